"""SimHash classes, token counts, mixing, packing, archives and licenses."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash

from orderlens.llm import components, licenses, mixing, packing, simhash, token_counts, warc
from tests.llm.conftest import ODD


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(points, max_bits):
    """Smallest key reachable, by comparing all pairs."""
    keys, root = sorted(points), {}
    for k in keys:
        if k in root:
            continue
        root[k], front = k, [k]
        while front:
            a = front.pop()
            for b in keys:
                if b not in root and (points[a] ^ points[b]).bit_count() <= max_bits:
                    root[b] = k
                    front.append(b)
    return root


def test_near_duplicate_classes(documents):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(12):
        text = rng.choices(words, k=400)
        for _ in range(8):
            text = list(text)
            text[rng.randrange(400)] = "changed"
            texts.append(" ".join(text))
    ids = rng.sample(range(10_000), len(texts))
    rows = simhash.near_duplicates(documents(list(zip(ids, texts)))).collect()
    points = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == points
    assert {r["doc_id"]: r["component_id"] for r in rows} == classes(points, 2)
    assert len(set(classes(points, 2).values())) < len(texts) - 20


def test_tree_leaves_hold_every_close_pair(spark, monkeypatch):
    rng = random.Random(6)
    crowd = rng.getrandbits(64)
    points = {i: rng.getrandbits(64) for i in range(400)}
    points |= {1000 + i: points[i] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for i in range(200)}
    points |= {2000 + i: crowd ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for i in range(200)}
    points = {i: p for p, i in {p: i for i, p in points.items()}.items()}
    monkeypatch.setattr(simhash, "LEAF_ROWS", 4)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 50)
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in points.items()], "id long, fingerprint long")
    roots = {r["node"]: r["component"] for r in components.connected_components(simhash.close_links(table, 2)).collect()}
    assert {i: roots.get(i, i) for i in points} == classes(points, 2)


def test_components_of_a_chain(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(40)} | {100: 100, 101: 100}


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_token_counts_equal_the_library(documents):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    rng = random.Random(7)
    letters = "  \n\tab the▁é<s>中文é🙂\x00x1=\r\xa0"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)] + [" " * k + "x" * k for k in range(70)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = token_counts.with_token_counts(documents(list(enumerate(texts))), model, limit=20).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        n = len(library.encode(text))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 20), text[:80]


def test_long_words_are_counted_but_not_remembered():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    rng = random.Random(3)
    # Made-up texts without spaces, one of them longer than what is merged at a time.
    texts = ["".join(rng.choices("天地玄黄宇宙洪荒abcde", k=n)) for n in [*[300] * 400, 500_000]] + ["", None, "a short text"]
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert token_counts.count_tokens(texts, model) == [len(sp.encode(t or "")) for t in texts]
    assert max(map(len, token_counts._loaded(model)[2])) <= token_counts.LONGEST_REMEMBERED



@pytest.mark.parametrize("group_rows", [5, 20_000])
def test_mix_meets_its_targets(documents, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rng = random.Random(8)
    rows = [(i, "w " * int(rng.paretovariate(1)), rng.choice(["a", "b", "b", "b", "b", "c", "é", "z", None])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", None), (1002, "five words are in here", "small"), (7, "w w w", "b"), (7, "w w w", "b")]
    mix = mixing.mix_sources(documents(rows)).collect()
    assert sum(r["repeats"] for r in mix) == len(rows)
    sizes, taken, largest, target = Counter(), Counter(), Counter(), {}
    for r in mix:
        s = r["source"]
        sizes[s] += r["size"] * r["repeats"]
        taken[s] += r["size"] * r["repeats"] * r["copies"]
        largest[s], target[s] = max(largest[s], r["size"] * r["repeats"]), r["target"]
        assert 0 <= r["copies"] <= 3 and r["source_size"] >= r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected, weight, capped = {}, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        expected = {s: 3 * sizes[s] if s in capped else rest * weight[s] / sum(weight[x] for x in names if x not in capped) for s in names}
        over = {s for s in names if expected[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    assert capped
    for s in names:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= largest[s]
    again = mixing.mix_sources(documents(rows).repartition(7)).collect()
    assert Counter(mix) == Counter(again)
    assert documents([]).count() == mixing.mix_sources(documents([])).count() == 0


def test_mixed_documents_repeat_whole_rows(documents):
    rows = [(i, f"a b c {i}", "big") for i in range(50)] + [(100 + i, "a b", "a") for i in range(3)]
    docs = documents(rows)
    taken = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).collect() if r["copies"]}
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert Counter(r["doc_id"] for r in out.collect()) == Counter(taken)


def test_packed_ids_are_whole(documents):
    name = tokenizer_file("word_bpe_49k.json")
    with open(name, encoding="utf-8") as f:
        source = f.read()
    library = tokenizers.Tokenizer.from_file(name)
    rng = random.Random(9)
    texts = ODD + [" ".join(rng.choices(["the", "of,", "Héllo", "x1", "it's\n", "don't", "\t..."], k=int(rng.paretovariate(0.6)) % 9000)) for _ in range(250)]
    pieces = packing.pack(documents(list(enumerate(texts))), source, 2).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"]:at], dtype="<u4").tobytes())
        assert at == len(ids)
    padding = 0
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 4096 and len(pieces) <= 256
        padding += 0 if at & (at - 1) == 0 else 4096 - at
    assert padding < 0.02 * sum(p["length"] for ps in by_doc.values() for p in ps)


def test_very_long_examples_are_cut_by_position():
    limits, n = packing.Limits(tokens=8, loss_tokens=8), 2_000_003
    ids = np.arange(n, dtype="<u4").tobytes()
    out = [p for s in packing.sequences(iter([packing.Piece(1, 0, ids, n, 0), packing.Piece(2, 0, b"", 0, 0)]), limits, 0.02) for p in s]
    assert b"".join(p.ids for p in sorted(out, key=lambda p: p.start)) == ids and {p.doc_id for p in out} == {1}
    words = packing.WordIds(open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read())
    # A made-up text without spaces.
    assert words["天地" * 500] == words["天地" * 500] and words["word"] and list(words) == ["word"]


def test_limits_on_segments_and_loss():
    limits = packing.Limits(tokens=100, segments=3, loss_tokens=40)
    rng = random.Random(10)
    examples = [packing.Piece(i, 0, bytes(4 * n), n, n // 2) for i, n in enumerate(rng.choices(range(1, 70), k=400))]
    out = list(packing.sequences(iter(examples), limits, 1.0))
    assert sum(p.length for s in out for p in s) == sum(p.length for p in examples)
    for s in out:
        assert sum(p.length for p in s) <= 100 and len(s) <= 3 and sum(p.loss for p in s) <= 40


def test_archives_round_trip(spark):
    same, folder = "<p>" + "é" * 80, "file://" + tempfile.mkdtemp(prefix="run-")
    pages = [(5, "http://a/ b\n", same), (3, None, same), (9, "u", same), (1, "u", "x" * 99), (2, "u", "x" * 99), (4, "u", None), (6, "u", ""),
             (7, "u", "WARC/1.1\r\n\r\n" * 20), (8, "u", "z" * 300_000), (10, "u", "x" * 100), (11, "u", "x" * 100), (9, "u", same)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    rows = Counter(tuple(r) for r in warc.archive_pages(table, folder).collect())
    import hashlib

    first = {5: 3, 9: 3, 11: 10}
    assert rows == Counter((i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                            "revisit" if i in first else "response", first.get(i)) for i, _, h in pages)
    assert warc.archive_pages(table.limit(0), folder).count() == 0


def test_licenses_in_texts(documents):
    texts = ["Some words here.\nReleased under the MIT License.\nMore words.", "licensed UNDER the apache license version 2.0",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "\n".join(licenses.GRANTS["MIT"][i:i + 60] for i in range(0, len(licenses.GRANTS["MIT"]), 60)).replace("\n", ""),
             "The license plate of the car under the tree.", *ODD]
    rows = {r["doc_id"]: r for r in licenses.with_licenses(documents(list(enumerate(texts)))).collect()}
    assert [rows[i]["license"] for i in range(len(texts))] == ["MIT", "Apache-2.0", "GPL-3.0", "CC-BY-NC-4.0", "MIT"] + [None] * (1 + len(ODD))


def test_license_search_finds_the_best_run_of_words():
    scanner = licenses.Scanner(licenses.default_templates(), 0.8)
    rng = random.Random(11)
    dice = lambda grams, t, n: 2 * sum((Counter(grams) & t).values()) / (len(grams) + n)
    for name, text in licenses.default_templates():
        words = licenses.WORD.findall(text.lower())
        words[rng.randrange(len(words))] = "other"
        grams = licenses.bigrams(words)
        # Every run of a short text; of a long one the whole.
        runs = [grams[i:j] for i in range(len(grams)) for j in range(i + 1, len(grams) + 1)] if len(grams) < 20 else [grams]
        for (other, full), (_, t), n in zip(licenses.default_templates(), scanner.templates, scanner.sizes):
            if 3 * sum((Counter(grams) & t).values()) < 1.99 * n:
                continue
            best = max((dice(run, t, n) for run in runs), default=0)
            found = licenses.Scanner([(other, full)], 0.8).best(" ".join(words)).get(other, 0)
            if len(grams) < 20:
                assert found == pytest.approx(best if best >= 0.8 else 0), (name, other)
            else:
                assert found >= (best if best >= 0.8 else 0) - 1e-9, (name, other)


@pytest.mark.parametrize("text, name", [
    ("This project is licensed under the MIT License - see the LICENSE.md file for details.", "MIT"),
    ("The code in this repository is released under the MIT License.", "MIT"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
])
def test_notices_inside_sentences(text, name):
    assert list(licenses.Scanner(licenses.default_templates(), 0.8).best(text)) == [name]


def test_every_license_has_its_own_name():
    templates = licenses.default_templates()
    scanner = licenses.Scanner(templates, 0.8)
    for name, text in templates:
        if text != licenses.GRANTS["BSD-2-Clause"]:  # both BSD licenses open with it
            assert next(iter(scanner.best("Some words before. " + text + " And some after."))) == name, text[:200]
    assert set(scanner.best(licenses.GRANTS["BSD-2-Clause"])) == {"BSD-2-Clause", "BSD-3-Clause"}
