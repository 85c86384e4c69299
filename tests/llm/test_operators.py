"""The text operators on small rows made up for the tests, against brute force or exact
round trips.  The rows hold nulls, empty texts, repeats and columns of clashing names."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tessera.llm import (contamination, language, lines, maintext, neardup, neighbours, packing, passages,
                         spans, substrings, warc)

SCHEMA = "doc_id long, text string, lang string, size long, key string, score double"


def _texts() -> list[str | None]:
    """Invented texts: random words, a shared passage, copies, near copies and odd rows."""
    chance = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("ari", "ola", "ué", "ent", "ix")]
    text = lambda n: " ".join(chance.choice(words) for _ in range(n))
    shared = text(60)
    texts = [text(chance.randint(1, 150)) for _ in range(25)]
    texts += [f"{text(20)}\n{shared} {text(15)}", f"{shared}\n{text(30)}", texts[3], texts[3].replace("a", "A") + "!"]
    long = text(200).split(" ")
    texts += [" ".join(long), " ".join([*long[:90], "changed", *long[91:]])]
    return [*texts, None, "", " \n\t ", "x", "a " * 300, "12 34 !?"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 2 else None, 7, "k", None) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _covered(units, width, counts):
    gone = bytearray(len(units))
    for k in range(len(units) - width + 1):
        if counts[units[k:k + width]] > 1:
            gone[k:k + width] = b"\1" * width
    return gone


@pytest.mark.parametrize("by", ["words", "bytes"])
def test_repeated_windows_match_brute_force(docs, none, by):
    width = 35 if by == "words" else 200
    units = [tuple((t or "").split()) if by == "words" else (t or "").encode() for t in _texts()]
    counts = Counter(u[k:k + width] for u in units for k in range(len(u) - width + 1))
    remove = passages.without_repeated_passages if by == "words" else substrings.without_repeated_substrings
    got = {r.doc_id: r for r in remove(docs).collect()}
    assert len(got) == len(units) and any(r.n_removed for r in got.values())
    for k, own in enumerate(units):
        gone = _covered(own, width, counts)
        left = [u for u, g in zip(own, gone) if not g]
        assert got[k].n_removed == sum(gone)
        assert (got[k].text == " ".join(left)) if by == "words" else (bytes(got[k].kept) == bytes(left))
    assert remove(none).count() == 0


def test_benchmark_overlap_matches_brute_force(spark, docs, none):
    passage = _texts()[25].split("\n")[1].split(" ")
    items = [(1, " ".join(passage[5:30])), (2, "X!"), (3, None), (10, " ".join(passage[:4])), (10, "never seen here")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.benchmark_overlap(docs, table).collect()}
    split = lambda t: "".join(c if c.isdigit() or c > "\x7f" or "a" <= c <= "z" else " " for c in (t or "").lower()).split()
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k:k + 13])].add(str(item))
    for k, text in enumerate(_texts()):
        words, hit, found = split(text), set(), set()
        for window, names in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s:s + len(window)]) == window:
                    hit |= set(range(s, s + len(window)))
                    found |= names
        assert (got[k].n_words, got[k].n_hit, got[k].item_ids) == (len(words), len(hit), sorted(found))
        assert got[k].contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    assert contamination.benchmark_overlap(none, table).count() == 0
    clean = contamination.benchmark_overlap(docs, table.limit(0))
    assert clean.where("contaminated or n_items > 0").count() == 0


def test_repeated_lines(spark):
    rows = [(1, "one two three four five six\nshort line\nkept as it is for now"),
            (2, "short line\none two three four five six\none two three CHANGED five six"),
            (3, "one two three four five\nzero one two three four five six\nkept as it was before then"),
            (4, None), (5, ""), (5, ""), (6, "今日はとても良い天気です\n\nshort lines\n短い"),
            (7, "今日はとても良い天気でも\n\nshort line\n短い\n短く\nhttp://a.b/c/1"), (8, "http://a.b/c/2")]
    out = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "9 AS n_lines", "'x' AS hash", "'y' AS gone"))
    got = sorted((r.doc_id, r.text, r.n_lines, r.n_removed) for r in out.collect() if r.text is not None)
    assert got == [(1, rows[0][1], 3, 0), (2, "", 3, 3), (3, "kept as it was before then", 3, 2),
                   (5, "", 1, 0), (5, "", 1, 0), (6, rows[6][1], 4, 0), (7, "\n短く\nhttp://a.b/c/1", 6, 3),
                   (8, "http://a.b/c/2", 1, 0)]
    assert out.where("text is null and n_lines = 0 and hash = 'x'").count() == 1


def test_repeated_lines_of_long_texts(spark):
    # Made-up texts of 40,000 lines; the second repeats all but its last line.
    text = "\n".join(f"line{k}" for k in range(40_000))
    rows = [(1, text), (2, text + "\nthe end"), (3, "line7"), (4, None)]
    out = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in out} == {(1, text, 40_000, 0), (2, "the end", 40_001, 40_000), (3, "", 1, 1),
                                       (4, None, 0, 0)}


@pytest.mark.parametrize("small", [neardup.SMALL_BUCKET, 0])
def test_near_duplicates(docs, none, monkeypatch, small):
    monkeypatch.setattr(neardup, "SMALL_BUCKET", small)
    got = {r.doc_id: r.class_id for r in neardup.near_duplicates(docs).collect()}
    joined = {k: c for k, c in got.items() if k != c}
    # Copies up to case, one changed word in 200, and texts without words.
    assert joined == {27: 3, 28: 3, 30: 29, 32: 31, 33: 31}
    assert neardup.near_duplicates(none).count() == 0


def test_near_duplicates_of_one_original(spark):
    # Made-up versions that are similar to their original but not to each other.
    chance = random.Random(8)
    original = [f"w{chance.randrange(10**6)}" for _ in range(250)]
    rows = [(0, " ".join(original))]
    for k in range(1, 1001):
        words = list(original)
        for part in range(4):
            words[60 * part + chance.randrange(5, 55)] = f"v{k}x{part}"
        rows.append((k, " ".join(words)))
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {(r.class_id, r.class_size) for r in found.collect()} == {(0, 1001)}


def test_near_duplicates_of_single_versions_in_a_large_group(spark):
    # Made-up texts: every tenth version has a copy that is similar to it, but not to the original.
    chance = random.Random(9)
    original = [f"w{chance.randrange(10**6)}" for _ in range(250)]
    change = lambda words, name, places: [f"{name}x{i}" if i in places else w for i, w in enumerate(words)]
    rows, copies = [(0, " ".join(original))], []
    for k in range(1, 1001):
        version = change(original, f"v{k}", {20, 70 + k % 40, 130})
        rows.append((k, " ".join(version)))
        if k % 10 == 0:
            copies.append(10000 + k)
            rows.append((10000 + k, " ".join(change(version, f"c{k}", {45, 160, 190, 220}))))
    shingles = {k: {tuple(t[i:i + 5]) for i in range(246)} for k, t in ((k, t.split()) for k, t in rows)}
    alike = lambda a, b: len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
    assert all(alike(k, 0) < 0.8 <= alike(k, k - 10000) for k in copies)
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert all(classes[k] == 0 for k in range(1001))
    assert sum(classes[k] == 0 for k in copies) >= 0.9 * len(copies)


def test_pairs_of_a_large_group_are_complete(spark):
    # Made-up versions of one text in one bucket, each with a near copy; every third is in the first text's class.
    chance = random.Random(10)
    original = [f"w{chance.randrange(10**6)}" for _ in range(120)]
    change = lambda words, name, n: [f"{name}x{i}" if i in places else w
                                     for places in [chance.sample(range(120), n)] for i, w in enumerate(words)]
    texts = []
    for k in range(60):
        version = change(original, f"v{k}", 1 + k % 6)
        texts += [version, change(version, f"c{k}", 2)[k % 9:]]
    rows = [(k, 0 if k % 3 == 0 else k, " ".join(t)) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "content long, class long, text string").repartition(3)
    found = neardup._group_pairs(table.select("content", "class"), table.select("content", "text"), 0.8)
    grams = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    every = [(a, b) for b in range(len(rows)) for a in range(b) if rows[a][1] != rows[b][1]]
    alike = {(a, b) for a, b in every if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])}
    got = [tuple(r) for r in found.select("a", "b").collect()]
    assert len(alike) > 50 and alike <= set(got) <= set(every)
    assert len(got) == len(set(got)) < len(every) / 2


def test_rarest_shingles_are_chosen_without_a_join(spark):
    # Made-up versions of one text, each with a word of its own: only the shingles around it are rare.
    words = [f"u{i}" for i in range(104)]
    rows = [(k, k, " ".join([*words[:50], f"v{k % 20}", *words[51:]])) for k in range(40)]
    table = spark.createDataFrame(rows, "content long, class long, text string").repartition(3)
    found = neardup._rarest(table, 0.8)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    rare = found.collect()
    held = Counter(r.shingle for r in rare)
    assert {r["size"] for r in rare} == {100} and set(Counter(r.content for r in rare).values()) == {21}
    assert all((held[r.shingle] == 2) == (r.place < 5) for r in rare)


def test_pipeline_tells_rows_apart_that_share_an_id(spark, monkeypatch):
    texts = [t for t in _texts()[:25] if len(t.split()) > 20][:6]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (5, texts[3]), (5, texts[3]), (6, texts[4])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert {tuple(r) for r in left.collect()} == {*rows[:3], *rows[4:]} and left.count() == 5
    benchmark = spark.createDataFrame([(1, texts[1]), (2, texts[2])], "item_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "load", lambda *_: benchmark)
    clean = corpus_pipeline.drop_contaminated(spark, table, "")
    assert {tuple(r) for r in clean.collect()} == {rows[0], *rows[3:]}


def test_archives_round_trip(spark, tmp_path):
    # Made-up payloads, one with text that looks like archive headers.
    pages = [(1, "http://a/é b", "x" * 90_000 + "é" * 9000), (2, None, None), (3, "http://b", ""),
             (4, "http://c", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n0\r\n\r\n"), (5, "http://a", "same"),
             (6, "http://d", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {tuple(r) for r in warc.archived_pages(table, str(tmp_path / "new")).collect()}
    raw = {p: (h or "").encode() for p, _, h in pages}
    want = {(p, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(),
             "revisit" if p in (2, 5) else "response", {2: 3, 5: 6}.get(p)) for p, b in raw.items()}
    assert got == want
    read = {r.page_id: r.payload for r in warc.read_archives(spark, str(tmp_path / "new")).collect()}
    assert bytes(read["1"]) == raw[1] and bytes(read["4"]) == raw[4]
    assert warc.unchunked(b"5\r\nab") is None


def test_archives_of_large_pages_that_share_an_id(spark, tmp_path):
    # Made-up payloads of several segments each: equal rows, two pages of one id, null ids.
    pages = [(1, "a" * 70_000), (1, "a" * 70_000), (2, "b" * 80_000), (2, "c" * 90_000), (None, "d" * 50_000),
             (None, "e" * 60_000), (0, "c" * 90_000)]
    table = spark.createDataFrame(pages, "page_id long, html string").selectExpr("*", "null url", "'x' digest")
    got = warc.archived_pages(table.repartition(3), str(tmp_path / "new")).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    want = [(p, len(h), digest(h), "revisit" if p == 0 else "response", 2 if p == 0 else None) for p, h in pages]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert warc.archived_pages(table.limit(0), str(tmp_path / "none")).count() == 0


def test_main_text(spark):
    page = ("<title>t</title><nav>menu</nav><div class='cookie-notice'>we use</div><article><h1>Head &amp; all</h1>"
            "<p>First <b>bold</b>er<br>line<p>Second<script>if (a</p>b)</script></p><form>mail</form></article>"
            "<div id=comments><p>me too</p></div><footer>f</footer>")
    rows = [(1, "http://a/1", page), (2, "http://a/2", page.replace("Second", "Other")), (3, None, None), (4, "x", "<p>")]
    got = {r.page_id: r.text for r in maintext.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & all\nFirst bolder line\nSecond", 2: "Head & all\nFirst bolder line\nOther", 3: "", 4: ""}


def test_languages(spark, none):
    # Invented sentences in two languages and one text that switches between them.
    en, fr = "the weather was rather nice with them ", "les oiseaux étaient très beaux dans leur jardin "
    rows = [(k, (en if k % 2 else fr) * 5, "en" if k % 2 else "fr") for k in range(20)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, en * 3), (2, fr), (3, en * 8 + fr * 4), (4, None), (5, "12 !?"), (6, "")]
    table = spark.createDataFrame(asked, "doc_id long, text string").selectExpr("*", "'old' AS score")
    got = {r.doc_id: r for r in language.identify_languages(table, model).collect()}
    assert [got[k].lang_pred for k in range(1, 7)] == ["en", "fr", "en", "und", "und", "und"]
    assert [s.lang for s in got[3].lang_spans] == ["en", "fr"] and 0.5 < got[3].score < 1
    empty = language.learn_languages(none)
    assert {r.lang_pred for r in language.identify_languages(table, empty).collect()} == {"und"}


def test_neighbours_reach_the_recall_of_the_index(spark):
    x = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    x[7] = x[3]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(x)), *odd], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact, hits = x.astype(np.float64), 0
    for q in range(0, 600, 20):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        hits += len({v for v, _ in got[q]} & set(np.argsort(-scores)[:10].tolist()))
        assert [s for _, s in got[q]] == pytest.approx([scores[v] for v, _ in got[q]])
    assert hits >= 0.9 * 300 and not set(got) & {900, 901, 902, 903}


def test_packing_is_lossless_and_gapless(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    ids = [[*encode(t or "", add_special_tokens=False).ids, 2] for t in _texts()]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed(docs, path).collect():
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, size in [*((pieces[k], len(i)) for k, i in enumerate(ids)), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size if size else at <= 4096 and at & (at - 1) == 0
    assert packing.packed(none, path).count() == 0


def test_letters_that_the_tokenizer_splits():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["before \u0130stanbul after it", "\u0958\u0932\u092e and \u09dc words", "\ufb2a\ufb4b then more"]
    ids, bounds = packing.PieceTokenizer(path)(next(spans.slices(pa.array(texts))))
    encode = Tokenizer.from_file(path).encode
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        encode(t, add_special_tokens=False).ids for t in texts]
