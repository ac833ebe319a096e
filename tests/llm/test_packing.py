"""Test that reassembled packed sequences match the reference tokenizer's token IDs."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import to_tuples
from tests.llm.corpus import LONG_TEXT, documents, make_text
from wakeline.llm import queries
from wakeline.llm.packing import pack_documents, write_buckets
from wakeline.llm.tokenizing import Encoder

_TEXT_FRAGMENTS = (
    *" \n\t\r\x1c\x85\xa0 　",
    " ",
    " ",
    "a",
    "é",
    "海",
    "«",
    "7",
    "'s",
    "<|endoftext|>",
)


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder(queries.standard_tokenizer())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), make_reference_encoder(path)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(reference, texts)
    )


def test_query_covers_every_token_exactly_once(spark, sample_dir, ids_of):
    chunks_by_doc = defaultdict(list)
    for chunk in queries.packed_sequences(spark, sample_dir).orderBy("start").collect():
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in to_tuples(
        queries.read_corpus(spark, sample_dir).select("doc_id", "text")
    ):
        ids = np.array([*ids_of(text), 0], "<u4")
        start = 0
        for chunk in chunks_by_doc[doc_id]:
            assert (chunk.start, chunk.doc_tokens, chunk.offset) == (start, len(ids), 0)
            assert chunk.ids_crc32 == zlib.crc32(ids[start : start + chunk.length])
            start += chunk.length
        assert start == len(ids)
        assert (
            len(chunks_by_doc[doc_id])
            == len(ids) // 1024 + (len(ids) % 1024).bit_count()
        )


def test_edge_case_rows_round_trip_through_buckets(spark, tmp_path, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, LONG_TEXT),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    packed_df = pack_documents(
        documents(spark, rows), queries.standard_tokenizer(), 64, end_id=7
    )
    write_buckets(packed_df, str(tmp_path / "buckets"))
    chunks = spark.read.parquet(str(tmp_path / "buckets")).orderBy("start").collect()

    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    assert all(
        len(chunk.ids) == 4 * chunk.length and 64 % chunk.length == 0
        for chunk in chunks
    )
    rebuilt = defaultdict(tuple)
    for chunk in chunks:
        rebuilt[chunk.doc_id, chunk.first_sequence_id] += tuple(
            np.frombuffer(chunk.ids, "<u4")
        )
    actual = Counter((doc_id, ids) for (doc_id, _), ids in rebuilt.items())
    assert actual == Counter((doc_id, (*ids_of(text), 7)) for doc_id, text in rows)


def test_batches_have_uniform_length_and_at_most_one_partial_batch_per_length(spark):
    corpus_df = documents(
        spark, [(n, make_text(n % 40, n)) for n in range(300)]
    ).coalesce(1)
    packed_df = pack_documents(
        corpus_df, queries.standard_tokenizer(), 16, batch_tokens=32
    )
    batches = to_tuples(packed_df.groupBy("batch_id", "length").sum("length"))
    assert len({batch_id for batch_id, *_ in batches}) == len(batches)
    assert max(tokens for *_, tokens in batches) == 32
    assert (
        max(Counter(length for _, length, tokens in batches if tokens < 32).values())
        == 1
    )


def test_rejects_non_power_of_two_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), queries.standard_tokenizer(), 1000)
