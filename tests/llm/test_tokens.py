import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopkeep.llm.bpe import encode_and_decode
from shopkeep.llm.token_counts import token_counts
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    pick = random.Random(3)
    return ODD + ["".join(pick.choice(" \n'astre.,<|1é \t-日") for _ in range(pick.randint(0, 60))) for _ in range(300)]


def test_counts_equal_the_library(spark, tokenizer_file):
    texts = _texts()
    library = Tokenizer.from_file(tokenizer_file)
    got = {r.doc_id: r for r in token_counts(documents(spark, texts), tokenizer_file, limit=512).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512), repr(text)


def test_ids_and_decoded_text_equal_the_library(spark, tokenizer_file):
    texts = _texts()
    library = Tokenizer.from_file(tokenizer_file)
    got = {r.doc_id: r for r in encode_and_decode(documents(spark, texts), tokenizer_file, with_ids=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, repr(text)
        assert got[i].decoded == (text or "") == library.decode(ids, skip_special_tokens=False)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, tokenizer_file):
    empty = documents(spark, ["x"]).limit(0)
    assert token_counts(empty, tokenizer_file).count() == 0
    assert encode_and_decode(empty, tokenizer_file).count() == 0
