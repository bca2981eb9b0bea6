import os
import random

import pytest
import regex
from tokenizers import Tokenizer

from offerloom.llm.token_counts import count_tokens, recent_letters, token_counter

#: Parts of made-up texts: contractions, blanks of many kinds, digits, signs, several scripts, emoji and special strings.
PARTS = """the|The| quick|isn't|I'LL|we're|'s| |  |   |\n|\n\n|\t|\r\n|\x0b|\x1c|\x1f|\x85|\u00a0|\u2003|\u3000|\u200b|\ufeff|1|2024|½|²|٣|!|...|--|<|>|{}|_|$|
Straße|été|naïve|Привет|мир|中文字|日本語|한국어|العربية|हिन्दी|é|🙂|👩\u200d👩\u200d👧|\ue000|\ufffd|\x00|ჼ|ꟊ|\U0001e900|\U00031350|<|endoftext|>|endoftext""".split("|")


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_those_of_the_library(tokenizer_json, prose):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(20_000)]
    texts += ["a <|endoftext|> b", "<|endoftext|>", "<|ENDOFTEXT|>", "x" * 50_000, " " * 50_000, prose(1, 100_000), None, ""]
    library = Tokenizer.from_str(tokenizer_json)
    assert token_counter(tokenizer_json)()(texts) == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_both_libraries_agree_on_all_other_characters(tokenizer_json):
    """Letters, digits and signs run together, so all characters of a kind are one piece."""
    split, recent = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str, regex.compile(recent_letters())
    characters = [chr(k) for k in range(0x110000) if not 0xD800 <= k < 0xE000 and not recent.match(chr(k))]
    for kind in (r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]", r"\s"):
        of_kind = regex.compile(kind)
        assert len(split("".join(filter(of_kind.match, characters)))) == 1


def test_odd_rows_and_other_columns(spark, documents, tokenizer_json):
    docs = documents([(1, None), (2, ""), (None, "two words"), (3, "one"), (3, "one")]).withColumnRenamed("n_chars", "n_tokens")
    got = count_tokens(docs, tokenizer_json)
    assert sorted(got.columns) == sorted(docs.columns)
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got.collect()) == [(0, 2), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert count_tokens(documents([]), tokenizer_json).collect() == []
    with pytest.raises(ValueError):
        count_tokens(docs, tokenizer_json.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))
