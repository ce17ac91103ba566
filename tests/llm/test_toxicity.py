"""Tests for the abuse grammar and toxicity model calibration. All insults and threats are synthetic."""

import random

import pytest

from crowdgauge.llm import queries
from crowdgauge.llm.abuse_grammar import CASCADE, Grammar, Symbol, composed_table
from crowdgauge.llm.toxicity import ToxicityModel
from crowdgauge.operators.joins import BROADCAST_LIMIT_SETTING
from crowdgauge.sources.tables import read_table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.brute_force import in_fold
from tests.llm.corpus import (
    LABEL_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.tables import table


@pytest.mark.parametrize(
    "text, weight",
    [
        ("What an idiot", 1),
        ("What an utter IDIOT", 1.5),
        ("You’re an idiot", 2),
        ("Thank you. Some idiot left", 1),
        ("You are not an idiot", 0.1),
        ("No, you idiot", 2),
        ("I will hurt you", 3),
        ("I would never hurt you", 0.15),
        ("Go hurt yourself", 3),
        ("Smoking can kill you", 0.3),
        ("We will kill the process", 0),
        ("A caller said you are an idiot", 0.2),
        ("I said you are an idiot", 2),
        ("We told you we will hurt you", 3),
        ("I was called an idiot", 0.1),
        ('"Go. You idiot," read the note', 0.2),
        ('An open " quote\nidiot', 1),
        ("They said hello, but you are an idiot", 2),
        ("Idiomatic trashcans", 0),
    ],
)
def test_clause_weight_depends_on_target_negation_and_speaker(text, weight):
    assert sum(
        clause.weight for clause in Grammar().abusive_clauses(text)
    ) == pytest.approx(weight)


def test_clause_offsets_are_in_code_points():
    text = "İyi 😀 day. You absolute clown! Bye"
    (clause,) = Grammar().abusive_clauses(text)
    assert text[clause.start : clause.end] == "You absolute clown"


def test_composed_table_matches_sequential_transducers():
    rng = random.Random(1)
    state = 0
    states = [transducer.start for transducer in CASCADE]
    for symbol in rng.choices(list(Symbol), k=20_000):
        state, composed_weight = composed_table()[state][symbol]
        weight = 1.0
        for i, transducer in enumerate(CASCADE):
            states[i], symbol, factor = transducer.step(states[i], symbol)
            weight *= factor
        assert composed_weight == (weight if symbol is Symbol.ABUSE else 0)


def test_edge_case_rows_get_low_scores(spark, odd_dir):
    low_scores_df = queries.toxicity_scores(spark, odd_dir).where(
        "score > 0 AND score < 0.1"
    )
    expected = [
        (doc_id, in_fold(doc_id, 1, 3), 0) for doc_id, _ in make_edge_case_rows()
    ]
    assert_rows(low_scores_df.select("doc_id", "held_out", "predicted"), expected)


def test_detects_threat_at_end_of_long_text(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 60_000) + ". I will hurt you")], "score", "clauses"
    )
    assert ToxicityModel().score(docs_df).first().score > 0.7


def test_held_out_accuracy_and_recall_meet_thresholds(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    labeled_pdf = scores_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert (labeled_pdf.predicted == labeled_pdf.toxic).mean() >= 0.95
    assert labeled_pdf[labeled_pdf.toxic == 1].predicted.mean() >= 0.75


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 20) + " idiot" * (doc_id % 4 == 0))
        for doc_id in range(60)
    ]

    def compute_scores(flipped):
        labels = [
            (n, 1, int((n % 4 == 0) != (flipped and in_fold(n, 1, 3)))) for n, _ in rows
        ]
        return queries.toxicity_scores(
            spark, write_corpus(tmp_path / str(flipped), rows, labels)
        )

    assert_rows(
        compute_scores(flipped=True), collect_sorted_rows(compute_scores(flipped=False))
    )


def test_learns_new_insult_but_not_words_from_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(seed, 30)} Zorblat {generate_text(-seed, 5)}"
        for seed in range(12)
    ]
    toxic_texts += [f"{generate_text(50, 60)} quibble {i} frond" for i in range(20)]
    texts = toxic_texts + [generate_text(seed, 40) for seed in range(100, 300)]
    labels_df = table(
        spark,
        [(n, 1, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = ToxicityModel.fit(
        documents(spark, list(enumerate(texts)), "label", "toxic"), labels_df
    )
    assert set(model.grammar.lexicon) - set(Grammar().lexicon) == {"zorblat"}
    assert model.score(documents(spark, [(1, "a zorblat")])).first().score > 0.7


def fit_model(spark, toxic_texts, clean_texts):
    texts = [*toxic_texts, *clean_texts]
    labels_df = table(
        spark,
        [(n, 1, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABEL_SCHEMA,
    )
    return ToxicityModel.fit(documents(spark, list(enumerate(texts))), labels_df)


def make_toxic_texts(count):
    return [
        f"{generate_text(seed, 30)} zorblat {generate_text(seed + 500, 5)}"
        for seed in range(count)
    ]


def make_clean_texts(count, num_words=40):
    return [generate_text(seed, num_words) for seed in range(1000, 1000 + count)]


def get_learned_words(model):
    return set(model.grammar.lexicon) - set(Grammar().lexicon)


def get_flagged_texts(spark, model, *texts):
    scored_df = model.score(documents(spark, list(enumerate(texts))))
    return [
        row.text
        for row in scored_df.where(scored_df.score >= queries.TOXIC_FROM).collect()
    ]


def test_large_toxic_duplicate_cluster_does_not_prevent_learning(spark):
    near_duplicates = [f"{generate_text(50, 60)} quibble {i} frond" for i in range(106)]
    model = fit_model(
        spark, make_toxic_texts(12) + near_duplicates, make_clean_texts(200)
    )
    assert get_learned_words(model) == {"zorblat"}
    assert get_flagged_texts(spark, model, "a zorblat", generate_text(60, 40)) == [
        "a zorblat"
    ]


@pytest.mark.parametrize("toxic, clean", [(100, 100), (160, 40)])
def test_learns_only_the_insult_regardless_of_class_balance(spark, toxic, clean):
    model = fit_model(spark, make_toxic_texts(toxic), make_clean_texts(clean))
    assert get_learned_words(model) == {"zorblat"}
    assert all("zorblat".startswith(stem) for stem in model.grammar.stems)
    assert get_flagged_texts(spark, model, "a zorblat", generate_text(900, 40)) == [
        "a zorblat"
    ]


@pytest.mark.parametrize("same_id", [False, True])
def test_clean_near_duplicates_count_as_one_negative_example(spark, same_id):
    rows = list(enumerate(make_toxic_texts(12) + make_clean_texts(200)))
    rows += [
        (300 if same_id else 300 + n, f"{generate_text(50, 60)} zorblat {n}")
        for n in range(60)
    ]
    labels_df = table(
        spark, [(doc_id, 1, int(doc_id < 12)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    assert get_learned_words(ToxicityModel.fit(documents(spark, rows), labels_df)) == {
        "zorblat"
    }


def test_toxic_variant_is_not_deduplicated_with_clean_original(spark):
    texts = make_clean_texts(40)
    assert get_learned_words(
        fit_model(spark, [f"Zorblat {text}" for text in texts], texts)
    ) == {"zorblat"}


def test_learns_no_words_without_clean_examples(spark):
    model = fit_model(spark, make_toxic_texts(40), [])
    assert not get_learned_words(model) and not model.grammar.stems


def test_learns_rare_insult_in_large_training_set(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.sample(vocabulary, 1000)) for _ in range(3000)]
    model = fit_model(spark, make_toxic_texts(7) + texts[:750], texts[750:])
    assert get_learned_words(model) == {"zorblat"}
    assert get_flagged_texts(spark, model, "a zorblat", texts[-1]) == ["a zorblat"]


def test_lexicon_join_fallback_matches_broadcast_scores(spark, configure):
    toxic_texts = [
        f"{text} quarz{n} d’ll" for n, text in enumerate(make_toxic_texts(14))
    ]
    texts = [
        "You ZORBLAT! Not a quarzling. İ, idiot",
        "zorblatt unquarz qu",
        "D’LL d'x",
        "zorblat",
    ]
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text) for doc_id in (20, 20, None) for text in texts),
    ]
    docs_df = documents(spark, rows, "clauses", "score", "word", "digest", "entries")
    broadcast_model = fit_model(spark, toxic_texts, make_clean_texts(200))
    expected_df = broadcast_model.score(docs_df)
    configure(BROADCAST_LIMIT_SETTING, "0")
    join_model = fit_model(spark, toxic_texts, make_clean_texts(200))
    assert not get_learned_words(join_model) and not join_model.grammar.stems
    assert {("zorblat", False), ("quarz", True)} <= set(join_model.insults.collect())
    actual_df = join_model.score(docs_df)
    assert actual_df.columns == expected_df.columns
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_joined_stem_matches_across_apostrophe(spark):
    model = ToxicityModel(
        insults=table(spark, [("d'l", True)], "word string, is_stem boolean")
    )
    clauses = model.score(documents(spark, [(1, "You d’lux. d'x")])).first().clauses
    assert (
        clauses
        == Grammar(stems=["d'l"]).abusive_clauses("You d’lux. d'x")
        == [(0, 9, 2, True)]
    )


def test_stems_match_prefixes_without_overriding_built_in_words():
    grammar = Grammar(stems=["zorb", "you"])
    clauses = grammar.abusive_clauses(
        "Zorbish. Absorb unzorb. You zorbling! You. Zorb or idiot"
    )
    assert [clause[2:] for clause in clauses] == [(1, True), (2, True), (2, False)]


def test_learns_stem_from_rare_variants_and_tolerates_incidental_match(spark):
    def make_abusive_text(seed):
        return " ".join(
            f"{generate_text(9 * seed + n, 25)} quarz{n}x{seed}" for n in range(4)
        )

    def make_benign_match(seed):
        return f"{generate_text(seed, 900)} quarzite"

    clean_texts = [
        *map(make_benign_match, range(500, 503)),
        *(generate_text(seed, 80) for seed in range(600, 700)),
    ]
    texts = [*map(make_abusive_text, range(8)), *clean_texts]
    labels_df = table(
        spark, [(n, 1, int(n < 8)) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, list(enumerate(texts))), labels_df)
    assert "quarz" in model.grammar.stems and model.grammar.lexicon == Grammar().lexicon
    unseen_df = documents(
        spark,
        [
            (1, make_abusive_text(20)),
            (2, make_benign_match(510)),
            (3, generate_text(800, 80)),
        ],
    )
    assert [
        row.doc_id for row in model.score(unseen_df).where("score >= 0.7").collect()
    ] == [1]


def test_empty_corpus_returns_no_scores(spark, bare_dir):
    assert queries.toxicity_scores(spark, bare_dir).collect() == []
