"""Token ids match the reference libraries in memory, in token files and in packed sequences."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from drawsight.llm import packing, queries, sentence_pieces, token_files, tokenizer
from drawsight.llm.ragged import RaggedArray
from drawsight.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from tests.helpers import collect_records, collect_sorted_tuples
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_mixed_texts,
    generate_text,
    table,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("ab eths.,'\n\t 1é  ́▁中İΣ\x85\x1c\U0001f9ea", max_size=40) | st.text(),
    min_size=1,
)
FAST_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@cache
def both_tokenizers(name):
    return Tokenizer(resolve_vocabulary_path(name), 2), tokenizers.Tokenizer.from_file(
        resolve_vocabulary_path(name)
    )


@cache
def both_piece_models():
    path = resolve_vocabulary_path(PIECES)
    return sentence_pieces.SentencePieceBpeModel(
        path
    ), sentencepiece.SentencePieceProcessor(model_file=path)


def reference_token_ids(name, text):
    return [
        *both_tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def encode_texts(encoder, texts):
    return (
        encoder.encode(RaggedArray.of_bytes([(text or "").encode() for text in texts]))
        .to_lists()
        .to_pylist()
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@FAST_SETTINGS
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    assert encode_texts(both_tokenizers(name)[0], texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_full_word_cache_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_BYTES", 100)
    for text in (generate_text(seed, 50) for seed in range(4)):
        assert encode_texts(both_tokenizers(BYTE_BPE)[0], [text]) == [
            reference_token_ids(BYTE_BPE, text)
        ]


def test_context_dependent_tokenizer_falls_back_to_whole_texts(tmp_path):
    reference = tokenizers.Tokenizer.from_file(resolve_vocabulary_path(BYTE_BPE))
    reference.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference.save(str(tmp_path / "prefixed.json"))
    encoder = Tokenizer(str(tmp_path / "prefixed.json"), 70_000)
    assert encode_texts(encoder, ["One.\nTwo, three"]) == [
        [*reference.encode("One.\nTwo, three").ids, 70_000]
    ]


def test_token_files_contain_every_document_in_id_order(spark, tmp_path):
    rows = [
        *((7 * n % 31 - 5, text) for n, text in enumerate(make_mixed_texts())),
        (40, "b"),
        (40, "a"),
        (40, "a"),
    ]
    source_df = table(
        spark,
        [(*row, "x") for row in [*rows, (None, "no id")]],
        "doc_id bigint, text string, start string",
    )
    output_dir = str(tmp_path / "a corpus")
    shards = collect_records(
        token_files.write(
            source_df,
            output_dir,
            Tokenizer(resolve_vocabulary_path(BYTE_BPE), 2),
            shard_tokens=500,
        )
    )
    expected = [
        (n, reference_token_ids(BYTE_BPE, text))
        for n, text in sorted((n, text or "") for n, text in rows)
    ]

    actual = sorted(
        collect_records(token_files.read(spark, output_dir)),
        key=lambda row: row["start"],
    )
    assert [(row["doc_id"], unpack_token_ids(row["ids"])) for row in actual] == expected
    assert [row["start"] for row in actual] == np.cumsum(
        [0] + [row["n_tokens"] for row in actual[:-1]]
    ).tolist()
    sorted_shards = sorted(shards, key=lambda shard: shard["token_base"])
    all_tokens = np.concatenate(
        [
            np.memmap(f"{output_dir}/{shard['shard']}.tokens", "<u2", "r")
            for shard in sorted_shards
        ]
    )
    assert all_tokens.tolist() == [token for _, ids in expected for token in ids]
    with pytest.raises(FileExistsError):
        token_files.write(
            source_df, output_dir, Tokenizer(resolve_vocabulary_path(BYTE_BPE), 2)
        )


def test_token_file_index_matches_reference(spark, small_dir):
    start, expected = 0, []
    for doc_id, row in sorted(collect_by_id(queries.read(spark, small_dir)).items()):
        ids = reference_token_ids(BYTE_BPE, row["text"])
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(collect_sorted_tuples(queries.token_file_index(spark, small_dir)))
        == expected
    )


@FAST_SETTINGS
@given(st.lists(st.integers(1, 20), min_size=1))
def test_capacity_tree_selects_first_fit_bin(sizes):
    tree = packing.CapacityTree(len(sizes), 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        first_fit = next(
            index for index, used in enumerate(bin_loads) if used + size <= 20
        )
        assert tree.place(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size


def test_packing_keeps_every_token_once_with_little_padding(spark):
    texts = [
        *make_mixed_texts()[:-1],
        *(
            generate_text(seed, random.Random(seed).randint(1, 90))
            for seed in range(600)
        ),
    ]
    source_df = documents(spark, texts, clashing=["group", "length", "ids"])
    packed_df = packing.pack_documents(
        source_df,
        Tokenizer(resolve_vocabulary_path(WORD_BPE), 2),
        length=256,
        group_pieces=250,
    ).cache()
    pieces = collect_records(packed_df)
    ids_by_document = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_document[piece["doc_id"]])
        ids_by_document[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    assert ids_by_document == {
        doc_id: reference_token_ids(WORD_BPE, text) for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == len(ids_by_sequence[piece["sequence_id"]])
        assert (piece["length"], piece["doc_tokens"]) == (
            len(piece["ids"]) // 4,
            len(ids_by_document[piece["doc_id"]]),
        )
        ids_by_sequence[piece["sequence_id"]] += unpack_token_ids(piece["ids"])
    assert sum(map(len, ids_by_sequence.values())) > 0.97 * 256 * len(ids_by_sequence)

    padded = {
        row["sequence_id"]: unpack_token_ids(row["ids"])
        for row in collect_records(packing.assemble_sequences(packed_df, 7, 256))
    }
    assert padded == {
        sequence_id: ids + [7] * (256 - len(ids))
        for sequence_id, ids in ids_by_sequence.items()
    }
    assert {len(ids) for ids in padded.values()} == {256}


def test_packing_keeps_duplicate_rows(spark):
    pieces = collect_records(
        queries.pack_with_checksums(
            table(spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, None)])
        )
    )
    expected = [
        (0, 1, checksum(reference_token_ids(WORD_BPE, "a b"))),
        (3, 1, checksum(reference_token_ids(WORD_BPE, "a b"))),
    ]
    actual = sorted((row["offset"], row["doc_id"], row["ids_crc32"]) for row in pieces)
    assert actual == [*expected, (6, 2, checksum([2]))]


def test_hot_doc_id_does_not_skew_packing_groups(spark):
    rows = [(0, "a b")] * 500 + [
        (index % 2 * index, generate_text(index, 3)) for index in range(1_000)
    ]
    pieces = collect_records(
        packing.pack_documents(
            table(spark, rows),
            Tokenizer(resolve_vocabulary_path(WORD_BPE), 2),
            group_pieces=50,
        )
    )
    expected = Counter(
        (doc_id, *reference_token_ids(WORD_BPE, text)) for doc_id, text in rows
    )
    assert (
        Counter((piece["doc_id"], *unpack_token_ids(piece["ids"])) for piece in pieces)
        == expected
    )
    # Each group fits in one sequence, so the piece count per sequence is the group size.
    assert max(Counter(piece["sequence_id"] for piece in pieces).values()) < 100


@FAST_SETTINGS
@given(EDGE_CASE_TEXT_LISTS)
def test_bpe_encoding_matches_sentencepiece(texts):
    model, reference = both_piece_models()
    assert encode_texts(model, texts) == reference.encode(
        texts, add_eos=True, num_threads=1
    )


def test_bpe_encoding_of_very_long_words_matches_sentencepiece():
    model, reference = both_piece_models()
    texts = [
        "".join(generate_text(1, 2000).split()),
        "a" * 5001,
        " " * 5003,
        "=" * 255,
        "-" * 257 + "ab" * 300,
    ]
    assert encode_texts(model, texts) == reference.encode(
        texts, add_eos=True, num_threads=1
    )


@FAST_SETTINGS
@given(
    st.lists(
        st.lists(
            st.integers(0, 270)
            | st.sampled_from([0, 1, 2, 28705])
            | st.integers(0, 31_999)
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(rows):
    model, reference = both_piece_models()
    ids = RaggedArray.of_bytes(
        [np.array(row, np.int32).tobytes() for row in rows], np.int32
    )
    assert model.decode(ids).to_pylist() == [
        reference.decode(row) if row else "" for row in rows
    ]


def test_sentence_pieces_round_trip_through_spark(spark):
    model = sentence_pieces.SentencePieceBpeModel(resolve_vocabulary_path(PIECES))
    reference = both_piece_models()[1]
    source_df = documents(spark, make_mixed_texts(), clashing=["ids", "decoded"])
    source_df = source_df.unionByName(
        table(spark, [(None, "twice")] * 2), allowMissingColumns=True
    )
    rows = collect_records(
        sentence_pieces.decode(sentence_pieces.encode(source_df, model), model)
    )
    assert len(rows) == len(make_mixed_texts()) + 2
    for row in rows:
        assert row["ids"] == reference.encode(row["text"] or "", add_eos=True)
        assert (
            row["decoded"]
            == reference.decode(row["ids"])
            == (row["text"] or "").replace("▁", " ")
        )
    invalid_ids_df = table(
        spark, [(0, None), (1, [264, None, 99_999, -1])], "doc_id int, ids array<int>"
    )
    decoded = [
        row["decoded"]
        for row in collect_records(sentence_pieces.decode(invalid_ids_df, model))
    ]
    assert decoded == ["", reference.decode([264, 0, 0])]


def test_sentence_piece_digests_match_reference(spark, small_dir):
    reference, expected = both_piece_models()[1], []
    for doc_id, row in sorted(collect_by_id(queries.read(spark, small_dir)).items()):
        ids = reference.encode(row["text"], add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(collect_sorted_tuples(queries.sentence_piece_digests(spark, small_dir)))
        == expected
    )
