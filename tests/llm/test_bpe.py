"""Test the backtracking BPE encoder against a merge-based reference and check round trips."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdgauge.llm import bpe, queries
from tests.comparison import assert_rows
from tests.llm.brute_force import make_bpe_encoder, sha256
from tests.llm.corpus import documents, make_edge_case_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
# Exclude unassigned Unicode code points, as libraries disagree on whether they are letters.
CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(
    " \n\t'stlea01.=-"
)


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.Codec(ranks), make_bpe_encoder(ranks)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(text=st.text(CHARACTERS, max_size=80))
def test_encoding_matches_reference_and_round_trips(encoders, text):
    codec, reference_encode = encoders
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [reference_encode(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_pretokenization_matches_reference_across_code_points(encoders):
    codec, reference_encode = encoders
    # An apostrophe joins a symbol before it, but starts a contraction after a letter or number.
    samples = [
        f"{chr(code)}'s" for code in range(0x40000) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(samples[start : start + 1000]) for start in range(0, len(samples), 1000)
    ]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text[0] for text, ids in zip(texts, actual) if ids != reference_encode(text)
    ] == []


@pytest.mark.parametrize("unit", ["a", "=", "-", "0", "ha", "ÃÂ", " ", "\n"])
def test_backtracking_on_long_runs_matches_reference(encoders, unit):
    codec, reference_encode = encoders
    texts = [unit * count for count in (*range(70), 5001)]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_peak_memory_per_byte_is_bounded_on_long_run(encoders):
    codec = encoders[0]
    long_run = pa.array(["=" * 20_000])
    codec.encode(long_run)
    tracemalloc.start()
    codec.encode(long_run)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * long_run.nbytes


@pytest.mark.parametrize("seed", range(20))
def test_handles_unreachable_tokens_and_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode(): None
        for _ in range(25)
    }
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    actual = bpe.Codec(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_bpe_encoder(ranks), texts))


def test_edge_case_rows_are_fully_encoded(spark, odd_dir, encoders):
    encoded = [
        (doc_id, text, encoders[1](text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (i, len(ids), sha256(" ".join(map(str, ids))), sha256(t))
        for i, t, ids in encoded
    ]
    assert_rows(queries.bpe_round_trip(spark, odd_dir), expected)


def test_decodes_stored_ids_and_preserves_other_columns(spark):
    docs_df = documents(spark, [(1, "é!"), (2, None)], "token_ids", "decoded")
    decoded_df = bpe.decode(bpe.encode(docs_df, BYTE_RANKS), BYTE_RANKS)
    expected = [
        (1, "é!", "clash", [195, 169, 33], "é!".encode()),
        (2, None, "clash", [], b""),
    ]
    assert_rows(decoded_df, expected)


def test_unknown_and_null_ids_decode_to_null(spark):
    values_sql = (
        "(array(195)), (array(65, 256)), (array(-1)), (array(65, NULL)), (NULL)"
    )
    decoded_df = bpe.decode(
        spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(token_ids)"), BYTE_RANKS
    )
    assert_rows(decoded_df.select("decoded"), [(b"\xc3",), *[(None,)] * 4])


def test_empty_corpus_returns_no_tokens(spark, bare_dir):
    assert queries.bpe_round_trip(spark, bare_dir).collect() == []
