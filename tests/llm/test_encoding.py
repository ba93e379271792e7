"""The fast encoder gives the ids of the tokenizers library for every text."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from velolake.llm import encoding

TEXTS = [None, "", " ", "a b a b", "  a  b ", "x\n y\t z  \n\n w", "it's 's  've", "a  b　c", "e ́x", "q" * 500 + " b " + "z" * 200 + "  c", "x" * 60_000, " " * 9_000]
TEXTS += ["The café, Über naïve: ÿÀ ÇA! it's don't' x.\ny end.) (a) ²a aª º1 9,5 µm ß×÷ Ünï-cödé", "a <|endoftext|> b<|endoftext|> c", "éa e, ́b İx ΑΣ ΑΣ. ǅ ﬁn"]
PARTS = [*"abcABC  \n\t.,'!?0123é ÉßİΣσςΩ中文😀́\x00\x01_²Ⅷ٣ ​ 'sÅﬁ", "'s", "<|endoftext|>", "</w>", " the", "Ång"]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_tokenizers(name, specials_as_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = specials_as_text
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(3_000)]
    fast = encoding.TextEncoder(path, specials_as_text)
    assert fast._fast
    for text, ids in zip(texts, fast.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, ascii(text)


def test_other_files_are_left_to_tokenizers(tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        changed = json.load(file) | {"normalizer": {"type": "Lowercase"}}
    path = tmp_path / "changed.json"
    path.write_text(json.dumps(changed), encoding="utf-8")
    encoder = encoding.TextEncoder(str(path))
    assert encoder._fast is None
    assert encoder.ids("A Bc") == encoder.ids("a bc")
