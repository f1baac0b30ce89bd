"""Text operators against brute-force versions on small texts made up for the tests."""

import collections
import itertools
import math
import os
import pathlib
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventloom.llm import (licenses, lm_scores, ngram_jaccard, packing, pieces, pii, site_lines,
                           toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in
                                  enumerate(texts)], schema)


@pytest.fixture(scope="module")
def word_texts():
    """Random texts with exact copies, near copies, odd white space, nulls and blanks."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 5, 30, 80]))) for _ in range(60)]
    base = rng.choices(words, k=90)
    for _ in range(45):  # near copies, enough of them to be compared in dense blocks
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return [*texts, *texts[:10], None, None, "", " \n", "One TWO", "one  two", "é É", "x" * 50_000]


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + min(n, len(words))]) for i in range(max(len(words) - n + 1, 1))} - {()}


def test_jaccard_components_match_brute_force(spark, word_texts):
    sets = [shingles(t) for t in word_texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, j in itertools.combinations(range(len(sets)), 2):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    docs = documents(spark, word_texts).withColumn("size", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in ngram_jaccard.jaccard_components(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_packing_gives_every_token_once(spark, word_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*word_texts, "a  b\n c\t d", "<|endoftext|> it's"]
    pieces_of, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(documents(spark, texts), length=64).collect():
        assert r.length * 4 == len(r.ids)
        pieces_of[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        got = b"".join(ids for _, ids, _ in sorted(pieces_of[i]))
        assert np.frombuffer(got, "<u4").tolist() == want
        assert {n for _, _, n in pieces_of[i]} == {len(want)}
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_hilbert_keys_visit_neighbours():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_patterns_match_plain_expressions():
    # Made-up addresses and numbers, whole and broken; none belongs to anyone.
    parts = ["a.b@x.com", "@", "a@b", "@c.de.fr", "1.2.3.4", ".5", "999.1.1.1", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (202) 555-0100", "+", "-", " ", "word", "é", "0001.2.3.4", "."]
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 8)))
        found = pii.find_patterns(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [
            m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert pii.find_patterns("pay 4111 1111 1111 1111 or call +1 (202) 555-0100") == [
        ("card", 4, 23), ("phone", 32, 49)]
    assert pii.find_patterns("a" * 200_000 + "1" * 200_000) == []


def test_terms_that_disclose_are_redacted(spark):
    # Made up: one handle always stands near the same address, in different wordings.
    texts = [f"note{'abcdefgh'[i]} from zorblax about day{'klmnopqr'[i]} via q@example.org" for i in range(8)]
    texts += [f"plain text from day via about {'xyzuvw'[i % 6]}thing" for i in range(300)] + [None, ""]
    texts += ["zorblax was here"]
    found = pii.find_personal_data(documents(spark, texts))
    assert set(found.columns) == {*SCHEMA.replace(",", "").split()[::2], "spans"}
    clean = [r.text for r in pii.redact(found).orderBy("doc_id").collect()]
    at_once = pii.redact_personal_data(documents(spark, texts))
    assert [r.text for r in at_once.orderBy("doc_id").collect()] == clean
    assert clean[0] == "notea from <term> about dayk via <email>"
    assert clean[-1] == "<term> was here" and clean[-3:-1] == [None, ""]
    assert clean[8:308] == texts[8:308]


def test_terms_disclose_from_anywhere_and_with_copies(spark):
    # Made up: a name far from its address, in three texts that have one copy each.
    texts = [f"note{c} zorblax senior manager department for river stone q@example.org" for c in "abc"] * 2
    texts += ["senior manager department for river stone example"] * 300
    # A passage that was only copied proves nothing.
    texts += ["quibble writes to w@example.org"] * 5
    found = pii.disclosing_terms(documents(spark, texts)).collect()
    assert {(r.doc_id, r.term) for r in found} == {(i, "zorblax") for i in range(6)}


def test_site_lines_drop_only_boilerplate(spark):
    texts = [f"menu\nstory {i}\n\n  end {i}" for i in range(40)] + [None, "", "menu"]
    out = site_lines.drop_boilerplate_lines(
        documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "a")))
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[3].text == "story 3\n\n  end 3" and rows[3].n_lines_dropped == 1
    assert [rows[i].text for i in (40, 41, 42)] == [None, "", ""]


def test_site_lines_of_small_sites_go_by_share(spark):
    texts = [f"menu\nstory {i}" for i in range(9)]
    texts += [f"{'offer' if i < 3 else 'note' if i < 5 else i}\ntale {i}" for i in range(20)]
    pages = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 9, "a").otherwise("b"))
    got = [r.text for r in site_lines.drop_boilerplate_lines(pages).orderBy("doc_id").collect()]
    assert got[:9] == [f"story {i}" for i in range(9)]
    assert got[9:12] == [f"tale {i}" for i in range(3)] and got[12:] == texts[12:]


def test_toxicity_folds_letters_and_spares_phrases(spark):
    # Made-up insult "grumbo" and neutral filler.
    rng = random.Random(1)
    filler = ["alpha", "beta", "gamma", "delta", "river", "stone", "cloud", "light"]
    texts, marks = [], []
    for i in range(300):
        words = rng.choices(filler, k=40)
        if i % 4 == 0:
            words[rng.randrange(40)] = "grumbo"
        texts.append(" ".join(words))
        marks.append((i, int(i % 4 == 0)))
    labels = spark.createDataFrame([*marks, (7777, None), (None, 1)], "doc_id long, toxic int")
    lexicon = toxicity.fit_lexicon(documents(spark, texts), labels, exceptions=("grumbo cheese",))
    assert "grumbo" in lexicon.weights
    odd = ["you GRUMB0 there", "a grümbо", "grumbo cheese", "grumbox", None, "", "stone " * 30_000]
    got = toxicity.score_toxicity(documents(spark, odd), lexicon).orderBy("doc_id").collect()
    assert [r.toxicity.score >= 0.5 for r in got] == [True, True, *[False] * 5]
    assert toxicity.fit_lexicon(documents(spark, texts), labels.where("toxic = 0")).weights == {}


def test_license_phrases_and_notices(spark):
    texts = ["MIT License, mit license. Apache-License", "Released under the MIT License.\nmore",
             "Licensed under CC BY-NC 4.0.", "the license", None, "", "Under the MIT"]
    got = [tuple(r) for r in licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == (0, 6, 3, 0, 4, ["apache", "mit"], ["apache", "mit"], 1.0)
    assert got[1][1:7] == (6, 1, 3, 3, ["mit"], ["mit"])
    assert got[2][2:] == (0, None, None, [], ["cc-by-nc"], 1.0)
    assert [r[1:] for r in got[4:6]] == [(0, 0, None, None, [], [], 0.0)] * 2 and got[6][6] == []


def test_license_notices_are_found_however_they_are_broken(spark):
    # Made-up surroundings; the notices are the templates themselves.
    texts, want = [], []
    for label, notice in licenses.TEMPLATES:
        wrapped = "\n * ".join(textwrap.wrap(f"Some file of ours. {notice}. More text follows here.", 78))
        narrow = "\n".join(textwrap.wrap(notice, 20))
        texts += [notice, wrapped, narrow]
        want += [label] * 3
    texts += ["Licensed under CC BY-SA 4.0, the code is released under the BSD terms and the "
              "Apache License, Version 2.0", "Licensed under CC BY 4.0\nLicensed under CC BY-NC 4.0"]
    got = collections.defaultdict(set)
    for r in licenses.license_matches(documents(spark, texts)).collect():
        got[r.doc_id].add(r.label)
    assert [got[i] for i in range(len(want))] == [{label} for label in want]
    assert got[len(want)] == {"cc-by-sa"}  # the words of the other notice stand too far apart
    assert got[len(want) + 1] == {"cc-by", "cc-by-nc"}


def test_packing_reads_the_vocabulary_once(spark, tmp_path):
    """Workers get the vocabulary sent and do not parse the file, which would cost each of them memory."""
    path = tmp_path / "own.json"
    path.write_bytes((pathlib.Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_bytes())
    packed = packing.pack_documents(documents(spark, ["one two", None]), tokenizer=str(path))
    path.unlink()
    want = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").encode("one two", add_special_tokens=False)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packed.collect()}
    assert got == {0: [*want.ids, 0], 1: [0]}


def test_license_blocks_match_brute_force(spark):
    """Made-up texts: notices with words changed, put in, left out or spread over the text."""
    rng = random.Random(8)
    notices = [(label, re.findall("[a-z0-9]+", t.lower())) for label, t in licenses.TEMPLATES]
    texts = ["MIT researchers released the data under a new license"]
    for _ in range(250):
        words = list(rng.choice(notices)[1])
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choices(["x", "the", "license", "mit"], k=rng.randint(0, 1))
            words = words or ["x"]
        gap = rng.choice([0, 0, 0, 1])
        noise = rng.choices(["a", "under", "software", "z"], k=40)
        texts.append(" ".join([*noise[:20], *[w + " q" * gap for w in words], *noise[20:]]))
    want = set()
    for i, text in enumerate(texts):
        held = text.lower().split()
        for label, notice in notices:
            reach, words = int(len(notice) / 0.9), set(notice)
            if any(len(words & set(held[s:s + reach])) >= 0.9 * len(words) for s in range(len(held))):
                want.add((i, label))
    got = {(r.doc_id, r.label) for r in licenses.license_matches(documents(spark, texts)).collect()}
    assert got == want and 50 < len({i for i, _ in want}) < 220 and 0 not in {i for i, _ in want}


@pytest.mark.parametrize("share", [1e-5, 0.003])
def test_backoff_scores_match_a_plain_count(spark, word_texts, share):
    texts = [t for t in word_texts if t is None or len(t) < 10_000]
    texts += [" ".join(f"v{i}" for i in range(60_000)), "v59999 v59998 v59999 v3"]
    split = [(t or "").encode().lower().split() for t in texts]
    one = collections.Counter(itertools.chain(*split))
    two = collections.Counter(p for w in split for p in itertools.pairwise(w))
    total = sum(one.values())
    got = {r.doc_id: r for r in lm_scores.backoff_scores(documents(spark, texts), share=share).collect()}
    for i, words in enumerate(split):
        want = sum(math.log(two[a, b] / one[a] if a else 0.4 * one[b] / total)
                   for a, b in zip([None, *words], words))
        assert got[i].n_words == len(words) and got[i].log_score == pytest.approx(want)
        assert (got[i].per_word is None) == (not words)


def test_ngrams_are_shuffled_in_groups(spark, word_texts):
    """A row for each n-gram and document would take twice the disk of the packed lists."""
    scores = lm_scores.backoff_scores(documents(spark, word_texts))
    plan = scores._jdf.queryExecution().toString()
    assert "hashpartitioning(group#" in plan and "hashpartitioning(gram#" not in plan


def test_texts_outside_the_corpus_back_off(spark):
    corpus = ["the cat sat on the mat", "The dog sat", None, "the cat ran"]
    texts = ["the dog ran on the mat the dog", "unseen words sat on the cat", "cat", "", None, "sat sat sat"]
    split = [(t or "").lower().split() for t in corpus]
    one = collections.Counter(itertools.chain(*split))
    two = collections.Counter(p for w in split for p in itertools.pairwise(w))
    got = {r.doc_id: r for r in lm_scores.scores_against(documents(spark, texts), documents(spark, corpus)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = sum(math.log(two[a, b] / one[a] if two[a, b] else 0.4 * max(one[b], 1) / sum(one.values()))
                   for a, b in zip([None, *words], words))
        assert got[i].n_words == len(words) and got[i].log_score == pytest.approx(want)


def test_pieces_are_the_best_split_and_decode():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = {p: model.scores[i] for i, p in enumerate(model.pieces)
             if i not in model.as_byte and p not in ("<unk>", "<s>", "</s>")}

    def best(word):
        score = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                value = known.get(word[start:end], model.penalty if end - start == 1 else -math.inf)
                score[end] = max(score[end], score[start] + value)
        return score[-1]

    texts = ["hello world", "  two  spaces ", "naïve 東京 😀\n\tx", "", "unbelievable"] + ["the end"] * 2
    for text, ids in zip(texts, model.encode_batch(texts), strict=True):
        assert model.decode(ids) == text
    for word in ["▁hello", "▁unbelievable", "▁naïve", "▁▁x"]:
        ids = model.split_words([word])[0]
        assert sum(model.scores[i] for i in ids) == pytest.approx(best(word))


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert ngram_jaccard.jaccard_components(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert pii.find_personal_data(none).count() == 0
    assert site_lines.drop_boilerplate_lines(none).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_lexicon(none, labels)).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert lm_scores.backoff_scores(none).count() == 0
