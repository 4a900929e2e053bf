"""Tests for BPE encoding and token counts against the reference tokenizer libraries."""

import itertools
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamlens.llm import bpe
from streamlens.llm.arrays import from_strings, to_lists
from streamlens.llm.token_counts import count_tokens
from streamlens.llm.tokenizer_files import (
    split_at_safe_boundaries,
    tokenizer_path,
    get_word_pattern,
)
from streamlens.llm.transducer import Transducer, compile_transducer
from streamlens.llm.vocabulary import Decoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    random_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [*"'stlAΣ1!  \n\xa0éà", "<|endoftext|>"]
TEXTS = [*EDGE_CASE_TEXTS, "The cat's mat. " * 40, random_prose(30_000, "long")]


@pytest.fixture(scope="module", params=[WORD_ENDS, BYTE_LEVEL])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path).read_bytes())


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_merges(vocabulary, text):
    chunks, _ = split_at_safe_boundaries(pa.array([text]))
    words = vocabulary.split(chunks.dictionary_decode()).flatten()
    return vocabulary.merge(words).flatten().to_pylist()


def build_transducer(output_dir, entries):
    fst_path = output_dir / "lexicon.fst"
    fst_path.write_bytes(compile_transducer(entries))
    return Transducer(str(fst_path))


@given(
    st.dictionaries(st.text("abc", max_size=4), st.lists(st.integers(0, 2), max_size=3))
)
@settings(deadline=None)
def test_transducer_lookup_returns_exactly_the_compiled_entries(
    tmp_path_factory, entries
):
    encoded_entries = {word.encode(): ids for word, ids in entries.items()}
    lexicon = build_transducer(tmp_path_factory.mktemp("fst"), encoded_entries)
    queries = [
        "".join(word) for n in range(5) for word in itertools.product("abc", repeat=n)
    ]
    is_known, *ids = lexicon.lookup(*from_strings(pa.array(queries)))
    assert (
        dict(itertools.compress(zip(queries, to_lists(*ids).to_pylist()), is_known))
        == entries
    )


def test_transducer_stores_shared_suffix_once(tmp_path):
    stems = [b"walk", b"jump", b"climb"]
    suffixes = [b"ing", b"ed"]
    entries = {
        stem + suffix: [i, 10 + j]
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }
    n_terminal_arcs = 1
    assert (
        build_transducer(tmp_path, entries).arc_count
        == len(b"".join(stems + suffixes)) + n_terminal_arcs
    )


@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")))
@settings(deadline=None, max_examples=300)
def test_chunk_split_and_merge_match_reference_token_ids(
    library, vocabulary, fragments
):
    assert encode_with_merges(vocabulary, "".join(fragments)) == encode_with_reference(
        library, "".join(fragments)
    )


@given(st.text("aeintsé", min_size=49, max_size=200))
@settings(deadline=None)
def test_long_word_merges_match_reference(library, vocabulary, word):
    assert encode_with_merges(vocabulary, word) == encode_with_reference(library, word)


def test_european_character_splitting_matches_reference(library, vocabulary):
    text = " ".join(f"a{char}{char}1{char}!{char}" for char in map(chr, range(0x530)))
    assert encode_with_merges(vocabulary, text) == encode_with_reference(library, text)


@pytest.mark.parametrize("max_words", [0, 1000])
def test_encode_and_decode_match_reference(spark, tmp_path, path, library, max_words):
    docs_df = with_clashing_columns(make_documents(spark, TEXTS, [(None, "twice")] * 2))
    lexicon = bpe.compile_lexicon(docs_df, path, str(tmp_path), max_words, min_count=2)
    rows = bpe.decode(bpe.encode(docs_df, path, lexicon), path).collect()

    (fst_path,) = tmp_path.glob("*.fst")
    is_known = Transducer(str(fst_path)).lookup(
        *from_strings(pa.array(["'s", "tail"]))
    )[0]
    assert is_known.tolist() == [max_words > 0, False]
    assert len(rows) == len(TEXTS) + 2
    assert_clashing_columns_kept(rows)
    for row in rows:
        assert row.token_ids == encode_with_reference(
            library, row.text
        ) and row.n_tokens == len(row.token_ids)
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)
        assert path.endswith(WORD_ENDS) or row.decoded == (row.text or "")


def test_word_counts_aggregate_across_rows(spark):
    counts_df = bpe.count_words(
        make_documents(spark, ["A b, a", None, "a"]), tokenizer_path(WORD_ENDS)
    )
    assert collect_sorted_rows(counts_df) == [(b",", 1), (b"a", 3), (b"b", 1)]


def test_decode_skips_null_and_unknown_ids(path, library):
    partial_utf8_id = 160
    token_ids = pa.array(
        [None, [], [500, None, -3, 10**6, partial_utf8_id]], pa.list_(pa.int32())
    )
    decoded = Decoder(Path(path).read_bytes()).decode(token_ids)
    assert decoded.to_pylist() == ["", "", library.decode([500, partial_utf8_id])]


def test_token_counts_match_reference_without_shuffle(spark, path, library):
    docs_df = with_clashing_columns(
        spark.createDataFrame(pa.table({"text": TEXTS * 2}))
    )
    counts_df = count_tokens(
        docs_df,
        path,
        limit=len(encode_with_reference(library, TEXTS[3])),
        batch_bytes=100,
    )
    rows = counts_df.collect()
    assert_clashing_columns_kept(rows)
    assert [(row.n_bytes, row.n_tokens) for row in rows] == [
        (len((text or "").encode()), len(encode_with_reference(library, text)))
        for text in TEXTS * 2
    ]
    assert [row.over_limit for row in rows] == [
        row.n_tokens > rows[3].n_tokens for row in rows
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_sentencepiece_counts_match_reference(spark):
    model = SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    for row in count_tokens(
        make_documents(spark, EDGE_CASE_TEXTS), tokenizer_path(PIECES)
    ).collect():
        assert row.n_tokens == len(model.encode(row.text or ""))


def test_tokenizer_without_safe_boundaries_skips_chunking(spark, tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_bytes())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    spec_path = tmp_path / "prefixed.json"
    spec_path.write_text(json.dumps(spec))
    assert get_word_pattern(spec) is None
    tokenizer = Tokenizer.from_file(str(spec_path))
    for row in count_tokens(
        make_documents(spark, EDGE_CASE_TEXTS), str(spec_path)
    ).collect():
        assert row.n_tokens == len(encode_with_reference(tokenizer, row.text))
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary(spec_path.read_bytes())


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    path = tokenizer_path(BYTE_LEVEL)
    assert collect_sorted_rows(
        bpe.decode(bpe.encode(invalid_utf8_df, path), path), "decoded"
    ) == [("a\ufffdb",)]
