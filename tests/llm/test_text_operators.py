"""Text operators on small rows against plain restatements of what they compute. All texts are made up."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from airpicture.llm import language_model, licenses, packing, quality, sentencepieces, simhash, token_counts, toxicity

ODD_TEXTS = [
    None, "", "   \n\t", "one", "One two", "don't STOP İstanbul ÉÀß ſ ªº 12½³ <|endoftext|> x", "Σας ΟΔΟΣ 日本 é",
    "a\x1cb\x85c\xa0d", "same text here again now", "same text here again now", "w " * 9000,
    "All rights  reserved.\nLicensed under CC BY-NC 4.0.", "x ## ##\nx ## ##\nplain line of words",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "made up", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_equal_the_library(docs, tokenizer):
    for r in token_counts.count_tokens(docs).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)


def test_packing_places_every_token_once_without_padding(docs, tokenizer):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, size=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for key, text in enumerate(ODD_TEXTS):
        found = b"".join(bytes(r.ids) for r in sorted(pieces[key], key=lambda r: r.start))
        assert np.frombuffer(found, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        length = 0
        for offset, n in sorted(parts):
            assert offset == length
            length += n
        assert length <= 256 and length & (length - 1) == 0 or length == 256


def test_windows_choose_the_level_with_the_least_squares():
    windows, chance = packing.Windows(64), random.Random(3)
    for _ in range(300):
        length = chance.randint(1, 63)
        counts = windows.count.copy()

        def squares(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 64
            return int((after**2).sum())

        usable = [h for h in range(64 - length + 1) if h == 0 or counts[h]]
        assert squares(windows.level_for(length)) == min(map(squares, usable))
        windows.place((0, 0, b"\0" * 4 * length, length))


def _fingerprint(text):
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: _fingerprint(t) for i, t in enumerate(ODD_TEXTS)}
    assert {i: r.fingerprint & (2**64 - 1) for i, r in rows.items()} == prints
    assert rows[0].component_id == rows[1].component_id == rows[2].component_id == 0
    assert rows[9].component_id == 8


def test_one_row_of_each_group_stays_with_its_own_columns(spark):
    first, second = "one two three four five six", "quite another text of seven words here"
    rows = [(7, first, 0.1), (7, first, 0.1), (7, second, 0.2), (3, first, 0.3), (None, first, 0.4),
            (None, "a text whose id got lost on the way", 0.5), (9, second, 0.6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row double")
    kept = [tuple(r) for r in simhash.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[3], rows[2], rows[5]], key=str)
    again = simhash.keep_one_of_each(spark, docs.where("row < 0.3"), "").collect()
    assert sorted(map(tuple, again)) == [rows[0], rows[2]]
    assert simhash.keep_one_of_each(spark, docs.limit(0), "").collect() == []


def test_filters_return_the_documents_columns_unchanged(spark, tmp_path):
    rows = [(i, "plain words " * 2 + " ".join(f"w{i}x{k}" for k in range(30)), "mine", -i, "own") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int, kept string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (toxicity.drop_toxic, quality.keep_good_quality):
        assert sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect())) == rows


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_bit_planes_find_all_near_pairs(radius):
    chance = np.random.default_rng(5)
    prints = chance.integers(0, 2**63, 300, dtype=np.uint64)
    prints[150:] = prints[:150] ^ (np.uint64(1) << chance.integers(0, 64, 150, dtype=np.uint64))
    prints[200:] ^= np.uint64(0b1011)
    found = set(zip(*(x.tolist() for x in simhash.near_pairs(prints, prints[:90], radius)), strict=True))
    wanted = {(i, j) for i in range(90) for j in range(300) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
    assert found == wanted


def test_large_buckets_keep_long_chains_together(spark):
    steps = [0]
    for i in range(60):
        steps.append(steps[-1] ^ (1 << i))
    prints = spark.createDataFrame([(x,) for x in steps], "fp long")
    links = simhash.linked_fingerprints(prints, 61, radius=1, bucket=8, largest=10)
    components = {r.node: r.component for r in simhash.components(links).collect()}
    assert len(components) == 61 and len(set(components.values())) == 1


def test_repeated_words_and_measures():
    chance = random.Random(1)
    for _ in range(200):
        words = [chance.choice("abc").encode() for _ in range(chance.randint(0, 25))]
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
        ids, different = quality._number(words)
        assert quality.repeated_words(ids, len(different)) == len(inside)
    text = "é# a\n\né# a\n \nb".encode()
    words = text.split()
    ids, different = quality._number(words)
    assert quality.text_measures(text, words, ids, len(different)) == (5, 7, 2, 1, 0)


def test_quality_learns_from_labels_and_survives_their_absence(spark, docs):
    chance = random.Random(2)
    word = lambda: "".join(chance.choice("aeiounrst") for _ in range(5))
    texts = [" ".join(word() + (" $$%" if i % 3 == 0 else "") for _ in range(40)) for i in range(240)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 240, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(rows, labels).collect()}
    assert sum(kept[i] == (i % 3 != 0) for i in range(1, 240, 2)) >= 115
    judged = quality.judge_quality(docs, labels.limit(0)).collect()
    assert len(judged) == len(ODD_TEXTS) and all(r.base_failed for r in judged if r.n_words < 10)


def _best_passage(scores):
    return max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)


def test_maximal_passages():
    chance = random.Random(4)
    for _ in range(300):
        scores = [chance.choice([-3, -1, -1, 1, 2, 4]) for _ in range(chance.randint(0, 14))]
        found = toxicity.maximal_passages(np.array(scores, float))
        assert max((s for s, _, _ in found), default=0) == max(0, _best_passage(scores))
        covered = {i for _, a, b in found for i in range(a, b)}
        assert covered >= {i for i, s in enumerate(scores) if s > 0}
        for s, a, b in found:
            assert s == sum(scores[a:b]) and all(sum(scores[a:m]) > 0 and sum(scores[m:b]) > 0 for m in range(a + 1, b))
        assert all(x[2] <= y[1] for x, y in zip(found, found[1:]))


def test_toxicity_on_held_out_rows(spark, docs):
    chance = random.Random(6)
    word = lambda: "".join(chance.choice("aeiounrst") for _ in range(3))
    texts = [" ".join(["vilebad" + word()[:2]] * 0 + [word() if i % 4 or k % 9 else "vileword" for k in range(50)])
             for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = toxicity.find_passages(rows, toxicity.fit_toxicity(rows, labels)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in found if r.doc_id >= 300)
    none = toxicity.find_passages(docs, toxicity.fit_toxicity(docs, labels.limit(0))).collect()
    assert len(none) == len(ODD_TEXTS) and all(0 <= r.score < 0.7 and not r.passages for r in none)


def test_neighbours_of_a_frequent_word_are_stored_once(spark):
    words = [language_model.END, b"the", b"a", b"b", b"c"]
    vocabulary = language_model.Vocabulary(words, np.ones(5, np.int64), 5, np.array([], np.int64), 1)
    texts = [f"the a the {'abc'[i % 3]}" for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    held = language_model.count_bigrams(docs, spark.sparkContext.broadcast(vocabulary), 2, most=50).collect()
    expected = Counter()
    for text in texts:
        items = [words.index(w) for w in (b"", *text.encode().split(), b"")]
        expected.update(pairwise(items))
    for name, pair in (("after", lambda item, other: (item, other)), ("before", lambda item, other: (other, item))):
        found = [(pair(int(p) * 2 + r.block, int(o)), int(n)) for r in held
                 for p, o, n in zip(*language_model._entries([pa.py_buffer(x) for x in r[name]]), strict=True)]
        assert len(found) == len(expected) and dict(found) == expected


def test_license_places_and_templates(docs):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    both = rows[11]
    assert (both.n_words, both.n_base, both.first_word, both.last_word) == (10, 2, 0, 5)
    assert both.base_labels == "cc-by,reserved" and both.labels == "cc-by,cc-by-nc-4.0,reserved" and both.score == 1.0
    assert tuple(rows[0])[1:] == (0, 0, None, None, "", "", 0.0)


def test_gains_equal_the_change_of_the_whole_likelihood():
    chance = np.random.default_rng(1)
    bigrams, classes = chance.integers(0, 9, (12, 12)), 3
    assigned = np.arange(12) % classes

    def likelihood(assigned):
        member = np.eye(classes, dtype=np.int64)[assigned]
        return language_model._likelihood(member.T @ bigrams @ member)

    for item in range(12):
        member = np.eye(classes, dtype=np.int64)[assigned]
        member[item] = 0
        after, before = bigrams[item] @ member, bigrams[:, item] @ member
        gain = language_model._gains((member.T @ bigrams @ member)[None], after[None], before[None], bigrams[item, item][None])[0]
        moved = [likelihood(np.where(np.arange(12) == item, c, assigned)) for c in range(classes)]
        assert np.allclose(gain - gain[0], np.array(moved) - moved[0])


def test_license_templates_equal_a_scan_of_all_windows(spark):
    pick = random.Random(4)
    sets = {label + str(i): licenses._words(t) for i, (t, label) in enumerate(licenses.TEMPLATES.items())}
    some = sorted({w for words in sets.values() for w in words})
    texts = ["a band released songs under a new label, and the singer, who studied at MIT, has no license to drive " * 9]
    for _ in range(150):
        parts = [" ".join(pick.choice(list(sets.values()))[pick.randrange(2):]) if pick.random() < 0.5 else pick.choice(["so", *some])
                 for _ in range(pick.randrange(1, 12))]
        texts.append(pick.choice([" ", "\n", ", "]).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.scan_licenses(docs, phrases={"no such phrase": "none"}).collect():
        words, found = licenses._words(texts[r.doc_id]), set()
        for (label, template), name in zip(sets.items(), licenses.TEMPLATES.values(), strict=True):
            step = max(1, len(template) // 2)
            windows = [set(words[at:at + len(template) + step]) for at in range(0, len(words), step)]
            if any(len(w & set(template)) >= 0.9 * len(set(template)) for w in windows):
                found.add(name)
        assert r.labels == ",".join(sorted(found)), texts[r.doc_id]
        assert r.doc_id or not r.labels


def test_wrapped_license_notices_are_found(spark):
    before = "some other words stand here\n" * 9
    texts = [
        before + "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and more",
        before + "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted",
        "Redistribution and use\nin source and binary\nforms, with or without\nmodification, are permitted",
        "Released under the BSD license by people who like it.\nAnother line of words, then a school named MIT",
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {0: "mit", 1: "bsd", 2: "bsd", 3: ""}


def test_language_model_is_a_distribution_and_matches_counts(docs):
    train = docs.where("doc_id != 4")
    model, counts = language_model.fit_language_model(train, frequent=20, own=8, groups=4, classes=3)
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(ODD_TEXTS)}
    seen = Counter(w for i, ws in tokens.items() if i != 4 for w in ws)
    total, kinds = sum(seen.values()), len(seen)
    for r in language_model.score_texts(docs, model, counts).collect():
        words = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(seen[w] > 0 for w in words))
        assert r.base_score == pytest.approx(base)
    numbers = model.vocabulary.numbers()
    first = model.word_class[0]
    mass = sum((n + 0.5) * 10 ** model.log_step[first, model.word_class[numbers([w])[0]]] for w, n in seen.items())
    mass += sum(0.5 * 10 ** model.log_step[first, c] for c in model.word_class[-4:])  # an unseen word of each ending
    assert mass == pytest.approx(1.0)


def test_words_of_equal_ending_are_clustered_by_their_neighbours(spark):
    chance = random.Random(5)
    texts = [(i, " ".join(f"{kind}{chance.randrange(40)}ish" for _ in range(20) for kind in "ab")) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    model, _ = language_model.fit_language_model(docs, frequent=30, own=8, groups=4, classes=3, block_tokens=3000)
    numbers = model.vocabulary.numbers()
    first, second = (set(model.word_class[numbers([b"%s%dish" % (kind, i) for i in range(40)])].tolist()) for kind in (b"a", b"b"))
    assert not first & second


def _segmentations(lattice, text):
    if not text:
        return [0.0]
    found = []
    for end in range(1, len(text) + 1):
        edge = lattice.edges.get(text[:end])
        score = edge[1] if edge else lattice.unknown_score if end == 1 else None
        if score is not None:
            found += [score + rest for rest in _segmentations(lattice, text[end:])]
    return sorted(found, reverse=True)


def test_segmentations_come_best_first_and_decode_to_the_text(docs):
    lattice = sentencepieces.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ["▁hello", "▁the▁cat", "▁a\nb", "▁é☃x", "▁▁x▁then"]:
        assert [s for s, _ in sentencepieces.Segmenter(lattice, 5)(text)] == pytest.approx(_segmentations(lattice, text)[:5])
    for r in sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, n=3)).collect():
        assert r.decoded == (ODD_TEXTS[r.doc_id] or "")
