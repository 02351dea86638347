"""Token counts equal the tokenizer library's, whatever the text."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from rankmeans.llm import tokens


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    return os.path.join(folder, tokens.VOCABULARY)


def test_counts_equal_library(docs_of, prose, odd_texts, vocabulary):
    rng = random.Random(2)
    letters = "abcdefgh  \n\t0123.,'\"é中\U0001f600ß-_/<|>"
    texts = [*odd_texts, prose(50), "a <|endoftext|> b<|endoftext|>", *["".join(rng.choice(letters) for _ in range(300)) for _ in range(40)]]
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    docs = docs_of(enumerate(texts))
    found = docs.select("doc_id", tokens.token_count("text", vocabulary).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in found] == expected
