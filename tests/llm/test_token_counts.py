import random

import pytest
import sentencepiece
import tokenizers

from shelfrank.llm.token_counts import tokenizer_path, with_token_counts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_documents_df,
    generate_text,
)

PIECES = [
    "the",
    " ",
    "  ",
    "\n",
    "é",
    "é",
    "😀",
    "\U000f0000",
    "▁",
    "'ll",
    "123",
    "<s>",
    "<|endoftext|>",
    "中文",
    "==",
]


def make_reference_token_counter(name: str):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(tokenizer.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(0)
    texts = [
        generate_text(0, 500),
        *EDGE_CASE_TEXTS,
        *(f"x{piece * 700} y" for piece in PIECES),
    ]
    texts += [
        "".join(rng.choice(PIECES) * rng.choice([1, 1, 1, 2, 40]) for _ in range(150))
        for _ in range(150)
    ]
    rows = collect_sorted_rows(
        with_token_counts(
            make_documents_df(spark, texts),
            tokenizer_path(name),
            chunk_chars=96,
            overlap_chars=6,
        )
    )
    count_tokens = make_reference_token_counter(name)
    assert [row["n_tokens"] for row in rows] == [
        count_tokens(text or "") for text in texts
    ]
    assert rows[0]["n_chunks"] > 30


def test_unsupported_tokenizer_file_type_raises(spark):
    with pytest.raises(ValueError, match="tokenizer files"):
        with_token_counts(make_documents_df(spark, []), "ranks.txt")
