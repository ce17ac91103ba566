"""Test secret scanning and redaction. All credentials in this file are fake."""

import time

import pytest

from crowdgauge.llm import queries
from crowdgauge.llm.secrets import PATTERN_KINDS, find_secrets, redact_secrets, scan
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, write_corpus

HEX = "0123456789abcdef" * 2
PATTERN_CASES = [
    f'😀 Token = "{HEX}" and AKIAMADEUPKEY123',
    f"AKIAMADEUPKEY12 {HEX[:-1]} {HEX.upper()} password=1234567 ſecret=12345678",
    "'API_KEY'  :  'a.b-c_d/e' passwd=token=12345678 token=secret: 12345678",
]


def find_added_spans(text):
    spans = (span for span in scan(text) if span.kind not in PATTERN_KINDS)
    return [(span.kind, text[span.start : span.end]) for span in spans]


@pytest.mark.parametrize(
    "text",
    [
        'db_pwd = "n0t r3al!x"',
        '{"clientSecret": "n0t r3al!x", "user": "someone-else"}',
        "signingKey := `n0t r3al!x`",
        "'db_pass' => 'n0t r3al!x',",
        'password: str = "n0t r3al!x"',
        "settings['auth.passphrase'] = 'n0t r3al!x'",
        '#define PRIVATE_KEY "n0t r3al!x"',
        'run --db-password="n0t r3al!x" --verbose',
        'It\'s simple: PASSWORD_PROD = """n0t r3al!x"""',
    ],
)
def test_detects_literal_by_sensitive_name_across_syntaxes(text):
    assert find_added_spans(text) == [("literal", "n0t r3al!x")]


@pytest.mark.parametrize(
    "text, literal",
    [
        ('private_key = """bm90\nr3al+x"""\nsize = """2048 bits"""', "bm90\nr3al+x"),
        (
            "tls:\n  private_key: |\n    bm90\n    r3al+x\n  port: 443",
            "    bm90\n    r3al+x",
        ),
        ("script: |\n  cd app\n  DB_PWD=n0t-r3al-1 ./run\n", "n0t-r3al-1"),
        ("curl -H 'Authorization: Bearer n0t.r3al-1' example.org", "n0t.r3al-1"),
        ("DATABASE_URL=postgres://app:notreal@db.example.org:5432/shop", "notreal"),
        ("Connect to redis://:n0t%21r3al@cache.example.org first.", "n0t%21r3al"),
    ],
)
def test_detects_secrets_in_multiline_values_headers_and_urls(text, literal):
    assert find_added_spans(text) == [("literal", literal)]


@pytest.mark.parametrize(
    "text", ["<pwd>n0t@r3al</pwd>", 'dsn = "Server=db;Pwd=n0t@r3al;Port=1"']
)
def test_detects_unquoted_values_in_markup_and_connection_strings(text):
    assert find_added_spans(text) == [("literal", "n0t@r3al")]


@pytest.mark.parametrize(
    "text, literals",
    [
        ('a = "n0t-r3al-1"\nb = a\nc = "other-text-2"\npwd = b', ["n0t-r3al-1"]),
        ('head = "n0t-"; tail = "r3al"; pwd = head + tail', ["n0t-", "r3al"]),
        ("BASE=n0t-r3al-1\nexport DB_PASS=${BASE}", ["n0t-r3al-1"]),
        ('v = "n0t-r3al-1"\npwd = f"{v}"', ["n0t-r3al-1"]),
        (
            'v = "stale-one-1"\nv = "n0t-r3al-1"\npwd = v\nv = "later-one-1"',
            ["n0t-r3al-1"],
        ),
        ("V=n0t-r3al-1\nURL=mysql://app:${V}@db.example.org", ["n0t-r3al-1"]),
        (
            'v = "n0t-r3al-1"\nheaders = {"Authorization": "Bearer " + v}',
            ["n0t-r3al-1"],
        ),
        ('v = "n0t-"\nv += "r3al"\npwd = v', ["n0t-", "r3al"]),
    ],
)
def test_propagates_constants_to_sensitive_names(text, literals):
    assert find_added_spans(text) == [("propagated", literal) for literal in literals]


@pytest.mark.parametrize(
    "text",
    [
        'pwd = os.environ["DB_PWD_2"]',
        "pwd = read_input(2)",
        "pwd = user_input",
        'headers = {"Authorization": f"Bearer {unknown}"}',
        "https://example.org:8443/@someone and https://example.org:8443?to=someone@example.org",
        'pwd = "never closed\non the next line"',
        'pwd == "n0t r3al!x"',
        'password_file = "conf/n0t.txt"; token_count = "1234567890"',
        'pwd = "********"; pass = "<your password>"; db_pwd = "${DB_PWD}"',
        "The key: patience. See https://example.org/pass:word",
        'monkey = "n0t r3al!x"; bypass = "n0t r3al!x"',
    ],
)
def test_benign_assignments_are_not_flagged(text):
    assert scan(text) == []


def test_scans_adversarial_input_in_linear_time():
    exponential_concat = 'v = "n0t-r3al"\n' + "v = v + v\n" * 20_000 + "pwd = v"
    start_time = time.perf_counter()
    assert find_added_spans(exponential_concat) == [("propagated", "n0t-r3al")]
    for fragment in (
        "a=",
        "a",
        "a.",
        '="',
        "a: ",
        "<a",
        "a=b= ",
        'a="""\n',
        "://a:",
        " a: |\n",
    ):
        scan(fragment * 100_000 + ": x")
    scan("".join(" " * depth + "a: |\n" for depth in range(1500)))
    assert time.perf_counter() - start_time < 30


def test_pattern_spans_match_reference(spark, tmp_path):
    rows = make_edge_case_rows() + list(enumerate(PATTERN_CASES, 100))
    result_df = queries.secret_spans(spark, write_corpus(tmp_path, rows))
    expected = []
    for doc_id, text in rows:
        spans = brute_force.find_secret_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, brute_force.sha256(serialized_spans)))
    assert_rows(result_df.drop("spans"), expected)
    assert (
        result_df.filter("doc_id = 100").first().spans
        == "assign:2:43,hex:11:43,access:49:65"
    )


def test_redacts_all_secrets_and_preserves_other_data(spark):
    rows = [*make_edge_case_rows(), (20, f'é token="{HEX}", pwd = "n0t r3al!x".')]
    redacted_df = redact_secrets(documents(spark, rows, "secrets", "masked"))
    expected = [
        *make_edge_case_rows(),
        (20, 'é token="[REDACTED]", pwd = "[REDACTED]".'),
    ]
    assert_rows(redacted_df, [(*row, "clash", "clash", "clash") for row in expected])
    assert find_secrets(redacted_df).filter("size(secrets) > 0").collect() == []


def test_empty_corpus_returns_no_secrets(spark, bare_dir):
    assert queries.secret_spans(spark, bare_dir).collect() == []
