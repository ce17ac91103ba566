SELECT * FROM interest_over_time WHERE week_date BETWEEN DATE '2023-04-16' AND DATE '2024-04-14'
