"""Tests for byte-pair encoding against a naive implementation and Hugging Face ``tokenizers``."""

import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from houselights.llm import bpe, word_splitting
from houselights.llm.queries import default_vocabulary, token_report
from tests.llm.corpus import (
    sort_rows,
    land,
    prose,
    table,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)

TEXT_FRAGMENTS = (
    *"It's WE'LL 12.5 naïve İ Σ ΟΔΟΣ ß ﬁ e\u0301 \u0301 漢字 \U0001f3ad".split(),
    *"\U0001fae8 ... '' </w>".split(),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\xa0",
        "\u2028",
        "\x1c",
        "\x85",
        "\u180e",
        "\u200b",
        "\x00",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
)


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def naive_bpe_merge(symbols, ranks, merged_ids):
    symbols = list(symbols)
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, i = min(candidates)
        symbols[i : i + 2] = [merged_ids[rank]]
    return symbols


def test_merge_symbols_merges_leftmost_lowest_rank_pair_first():
    rng = random.Random(1)
    for _ in range(500):
        pairs = rng.sample([(a, b) for a in range(5) for b in range(5)], 12)
        ranks = dict(zip(pairs, range(12)))
        merged_ids = rng.choices(range(5), k=12)
        symbols = rng.choices(range(3), k=rng.randrange(40))
        expected = naive_bpe_merge(symbols, ranks, merged_ids)
        assert bpe.merge_symbols(symbols, ranks, merged_ids) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_matches_reference_on_edge_case_text(name, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 50)
    reference = Tokenizer.from_file(get_vocabulary_path(name))
    rng = random.Random(2)
    codec = bpe.Codec(json.loads(reference.to_str()))
    for _ in range(2000):
        random_char = chr(
            rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)])
        )
        text = "".join(rng.choices([*TEXT_FRAGMENTS, random_char], k=12))
        ids = reference.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(ids[1:]) == reference.decode(
            ids[1:], skip_special_tokens=False
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_matches_reference_on_unicode_stable_characters(name):
    reference = Tokenizer.from_file(get_vocabulary_path(name))
    codec = bpe.Codec(json.loads(reference.to_str()))
    chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x10000))
    ]
    stable_chars = list(filter(word_splitting._is_unicode_stable, chars))
    for start in range(0, len(stable_chars), 500):
        text = "".join(
            f"A{char}\u0323.{char}1 {char} "
            for char in stable_chars[start : start + 500]
        )
        assert (
            codec.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunking_does_not_change_tokens(name, monkeypatch):
    monkeypatch.setattr(word_splitting, "_LONG_STRETCH", 9)
    monkeypatch.setattr(word_splitting, "_SHORT_STRETCH", 1)
    reference = Tokenizer.from_file(get_vocabulary_path(name))
    rng = random.Random(3)
    codec = bpe.Codec(json.loads(reference.to_str()))
    for _ in range(1500):
        text = "".join(rng.choices([*TEXT_FRAGMENTS, *" \n" * 5], k=40))
        assert (
            codec.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_library_fallback_only_splits_words_near_recent_unicode_character(monkeypatch):
    with open(default_vocabulary(), encoding="utf-8") as file:
        splitter = word_splitting.WordSplitter(json.load(file))
    fallback_inputs = []
    monkeypatch.setattr(
        splitter,
        "_by_library",
        lambda text: fallback_inputs.append(text) or text.split(),
    )
    words = ["so"] * 50_000 + ["\U0001fae8"] + ["so"] * 50_000
    assert list(splitter.words(" ".join(words))) == words
    assert len(fallback_inputs) == 1 and len(fallback_inputs[0]) < 200


def test_byte_level_vocabulary_round_trips_text(spark):
    path = get_vocabulary_path("byte_bpe_50k.json")
    rows = build_rows_with_edge_cases(["".join(TEXT_FRAGMENTS)])
    encoded_df = bpe.encode(table(spark, rows), path)
    assert sort_rows(bpe.decode(encoded_df, path)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [64, None, 999_999, -1, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
    assert sort_rows(
        bpe.decode(encoded_df, get_vocabulary_path("byte_bpe_50k.json"))
    ) == [(1, ""), (2, "ab")]


def test_token_report_digests_match_reference(spark, tmp_path):
    reference = Tokenizer.from_file(default_vocabulary())
    rows = build_rows_with_edge_cases(prose(random.Random(seed)) for seed in range(300))

    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    corpus_dir = land(
        tmp_path, documents=add_conflicting_columns(table(spark, rows)).coalesce(1)
    )
    assert sort_rows(token_report(spark, corpus_dir)) == sort_rows(
        build_expected_row(*row) for row in rows
    )


def test_encode_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Tokenizer.from_file(default_vocabulary()).to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        bpe.encode(table(spark, []), str(tmp_path / "dropout.json"))
