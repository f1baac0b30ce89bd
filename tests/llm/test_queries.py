"""The corpus jobs' own columns against plain Python over a small table with odd rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventloom.llm import queries


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def test_checksums_of_packed_pieces(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in texts.items()}
    pieces = queries.packed_sequences(spark, odd_dir).collect()
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4").tobytes()
        assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(part), len(ids[p.doc_id]))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_digest_of_personal_data(spark, odd_dir, texts):
    got = {r.doc_id: r for r in queries.personal_data(spark, odd_dir).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, fits)) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, text) if fits(m[0])]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        assert got[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), i
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(f[3] == k for f in found) for k in PATTERNS]


def test_held_out_documents_and_line_lengths(spark, odd_dir, texts):
    for r in queries.toxicity_scores(spark, odd_dir).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    lines = queries.lines_without_boilerplate(spark, odd_dir).collect()
    assert len(lines) == len(texts)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines)
