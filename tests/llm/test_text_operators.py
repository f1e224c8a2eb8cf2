"""The text operators on small made-up tables, against brute force, exact round trips or held-out texts."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest

from corpus_pipeline import drop_near_copies
from hexgrowth.llm import simhash
from hexgrowth.llm.decontamination import MOST_EDITS, Items, benchmark_passages, edit_distance
from hexgrowth.llm.extraction import extract_main_text, main_text
from hexgrowth.llm.fingerprints import near_copies, with_fingerprints
from hexgrowth.llm.lines import drop_repeated_lines, one_edit, repeated_lines
from hexgrowth.llm.packing import pack_examples
from hexgrowth.llm.quality import grade_documents
from hexgrowth.llm.sharding import shard_documents
from hexgrowth.llm.text import connected_groups, words
from hexgrowth.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, lang string, source string, score double, line int"


def sentence(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "tu", "ser", "an"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: plain ones, copies, near copies, NULL, empty, one word and one very long text."""
    texts = [sentence(i, 60) + "\n" + sentence(i + 100, 30) for i in range(30)]
    near = texts[0].split(" ")
    near[20] = "changed"
    texts += [texts[0], texts[0], " ".join(near), None, "", None, "word", sentence(7, 30_000), "Ä " * 50]
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", 0.5, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_connected_groups(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 50), (50, 75), (7, 7)]
    found = {r["node"]: r["root"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 50: 50, 75: 50, 100: 50}


def test_packing_gives_every_id_back(docs, none):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    limits = (256, 4, 200)
    pieces = pack_examples(docs.withColumn("prompt", docs.lang), file, limits=limits).toPandas()
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist()
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in (row.lang, row.text)]
        assert ids == expected[0] + expected[1] + [1]
        assert own.loss_tokens.sum() == len(expected[1]) + 1
    pieces["n"] = pieces.ids.map(len) // 4
    sums = pieces.groupby("sequence_id").agg(n=("n", "sum"), segments=("n", "size"), loss=("loss_tokens", "sum"))
    assert (sums.n <= 256).all() and (sums.segments <= 4).all() and (sums.loss <= 200).all()
    assert pack_examples(none, file).count() == 0


def test_simhash_groups_equal_brute_force(docs, none):
    found = simhash.simhash_groups(docs).toPandas().sort_values("doc_id")
    prints = [simhash.fingerprint(r.text) for r in docs.orderBy("doc_id").collect()]
    least = list(range(len(prints)))
    for _ in least:
        least = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert found.component_id.tolist() == least
    assert simhash.simhash_groups(none).count() == 0


def test_documents_without_an_id_stay(spark):
    rows = [(1, sentence(1, 60)), (2, sentence(1, 60)), (None, sentence(2, 60)), (3, sentence(3, 60))]
    found = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in found} == {rows[0], *rows[2:]}


def test_golay_keys_meet_within_four_bits():
    rng, errors = np.random.default_rng(1), simhash.near_errors()
    a = rng.integers(0, 2**64, 3000, dtype="u8")
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype("u8")
    keys = [simhash.golay_keys(x, errors) for x in (a, b)]
    assert all(set(x[x >= 0]) & set(y[y >= 0]) for x, y in zip(*keys))


def test_repeated_lines_equal_brute_force(docs, none):
    every = [(r.doc_id, i, words(x)) for r in docs.orderBy("doc_id").collect() for i, x in enumerate((r.text or "").split("\n"))]
    every = [x for x in every if len(x[2]) >= 4]
    gone = {(d, i) for k, (d, i, w) in enumerate(every) if any(w == v or min(len(w), len(v)) >= 10 and one_edit(w, v) for _, _, v in every[:k])}
    assert {tuple(r) for r in repeated_lines(docs).collect()} == gone
    rest = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert rest[30].text == "" and rest[33].text is None and rest[34].text == "" and len(rest) == docs.count()
    assert drop_repeated_lines(none).count() == 0


def test_lines_with_an_edit_at_any_place(spark):
    rows = []
    for n in (10, 11, 12):
        line = sentence(900 + n, n).split(" ")
        for i in range(n):
            rows += [line[:i] + ["other", str(i)] + line[i + 1 :], line[:i] + line[i + 1 :], line[:i] + ["new"] + line[i:], line[:i] + ["x"] + line[i + 1 :]]
        rows.append(line)
    random.Random(5).shuffle(rows)
    gone = {i for i, w in enumerate(rows) if any(w == v or min(len(w), len(v)) >= 10 and one_edit(w, v) for v in rows[:i])}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id for r in repeated_lines(docs).collect()} == gone


def test_lines_of_two_texts_with_one_id(spark):
    shared, own = sentence(1, 12), sentence(2, 12)
    rows = [(1, shared), (2, f"{own}\n{shared}\nshort"), (2, "one line"), (2, f"{sentence(3, 12)}\nkept\n{shared}"), (2, None)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "", r.lines_dropped) for r in found) == sorted(
        [(1, shared, 0), (2, f"{own}\nshort", 1), (2, "one line", 0), (2, f"{sentence(3, 12)}\nkept", 1), (2, "", 0)]
    )


def test_fingerprints(docs, none):
    prints = with_fingerprints(docs, fingerprint="text")
    by_id = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert by_id[0] == by_id[30] == by_id[31] and by_id[33] == by_id[34] == "0" * 128 and len(by_id[37]) == 128
    copies = {r.doc_id: r.copy_of for r in near_copies(prints).collect()}
    assert copies[30] == copies[31] == 0 and 5 not in copies
    assert near_copies(with_fingerprints(none, fingerprint="text")).count() == 0


def test_near_copies_among_variants_of_a_template(spark, monkeypatch):
    rng = np.random.default_rng(11)
    digits = np.where(rng.random((600, 128)) < 0.8, 3, 12)  # invented fingerprints, about 68 % alike
    digits = np.concatenate([digits, digits[[550, 560]]])
    digits[-1, 60:64] = 7
    copies = set()
    for i in range(1, len(digits)):
        equal = digits[:i] == digits[i]
        if (equal.reshape(i, 16, 8).all(axis=2).any(axis=1) & (equal.mean(axis=1) >= 0.8)).any():
            copies.add(i)
    assert {600, 601} <= copies
    rows = [(i, "".join(f"{d:x}" for d in row)) for i, row in enumerate(digits)]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    for part in (2_000, 90):
        monkeypatch.setattr("hexgrowth.llm.fingerprints.PART", part)
        found = {r.doc_id: r for r in near_copies(prints).collect()}
        assert set(found) == copies and found[600].copy_of == 550
        assert all(r.copy_of < i and r.likeness == (digits[i] == digits[r.copy_of]).mean() for i, r in found.items())


def test_benchmark_passages(spark, docs, none):
    items = [(i, sentence(500 + i, 25)) for i in range(10)] + [(10, None), (11, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[1][1].split(" ")
    edited[12] = "other"
    planted = [(1000, "before " + items[0][1].upper() + " after"), (1001, sentence(3, 40) + " " + " ".join(edited)), (1002, None)]
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(planted, "doc_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(rows, benchmark).collect()} == {(1000, 0), (1001, 1)}
    assert benchmark_passages(none, benchmark).count() == 0
    assert benchmark_passages(docs, benchmark.where("false")).count() == 0


def with_edits(text: str, share: float, rng: random.Random) -> str:
    """A text with so large a share of its characters replaced, removed or added at random."""
    chars = list(text)
    for at in sorted(rng.sample(range(len(chars)), int(share * len(chars))), reverse=True):
        chars[at : at + 1] = rng.choice([[rng.choice("abcdefgh ")], [], [chars[at], rng.choice("abcdefgh ")]])
    return "".join(chars)


@pytest.mark.parametrize("share", [0, 0.05, 0.1, 0.15, 0.2])
def test_passages_are_found_up_to_the_edit_bound(share):
    rng = random.Random(5)
    texts = [sentence(900 + i, 30) for i in range(100)]
    items, found = Items(list(enumerate(texts))), 0
    for i, text in enumerate(texts):
        before, after = sentence(2000 + i, 50), sentence(3000 + i, 50)
        hits = {hit[0]: hit[1:] for hit in items.passages(f"{before} {with_edits(text, share, rng)} {after}")}
        found += i in hits
        assert share or hits == {i: (0, 50, 30)}
    assert found >= 90


def test_passages_equal_a_search_of_all_windows():
    rng = random.Random(6)
    texts = [sentence(700 + i, 12) for i in range(8)]
    items = Items(list(enumerate(texts)))
    for i in range(8):
        ws = " ".join([sentence(i, 15), with_edits(texts[i], 0.05, rng), sentence(i + 50, 15)]).split()
        windows = [(a, b - a) for a in range(len(ws)) for b in range(a + 1, min(a + 20, len(ws)) + 1)]
        wanted = []
        for item, text in enumerate(texts):
            best = min((edit_distance(text, " ".join(ws[a : a + n])), a, n) for a, n in windows)
            if best[0] <= int(MOST_EDITS * len(text)):
                wanted.append((item, *best))
        assert items.passages(" ".join(ws)) == wanted and wanted


def test_passages_of_odd_items_and_texts():
    a, b = sentence(1, 20), sentence(2, 20)
    assert {hit[0] for hit in Items([(1, a), (None, b)]).passages(b + " " + a)} == {1, None}
    assert [hit[:2] for hit in Items([(1, a), (1, b), (1, b)]).passages(b + " " + a)] == [(1, 0), (1, 0)]
    assert Items([(1, "ka " * 40)]).passages("ka " * 3000)[0][:2] == (1, 0)
    assert Items([(1, a)]).passages(sentence(3, 60_000) + " " + a)[0][1:] == (0, 60_000, 20)
    assert all(Items([(1, a)]).passages(text) == [] for text in (None, "", "ka", "ka " * 5000, "\ud800"))
    assert Items([]).passages(a) == []


def test_edit_distance_equals_table():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert edit_distance(a, b) == row[-1]


def test_shards_are_even_and_keep_copies(docs, none):
    many = docs.where("length(text) < 2000 OR text IS NULL")
    found = shard_documents(many, 3).toPandas()
    assert sorted(found.doc_id) == sorted(r.doc_id for r in many.collect())
    loads = found.groupby("shard")["size"].sum()
    assert len(loads) == 3 and loads.max() - loads.min() <= 3 * found["size"].max()
    assert (found.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard").slot)
    assert shard_documents(none, 3).count() == 0


def test_main_text(spark):
    page = (  # an invented page
        "<html><head><title>No</title><script>x='</p>'</script></head><body class='home'><nav>Menu</nav><div class='cookie-notice'>Yes</div>"
        "<article><h1>Fish &amp; chips</h1><p>One  <b>bold</b>\nword.<p>Two<div class='comments'>Me too</div></article><footer>End</footer></body></html>"
    )
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", ""), (4, "http://a.example/3", "<p>Alone</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {1: "Fish & chips\nOne bold word.\nTwo", 2: "", 3: "", 4: "Alone"}
    assert extract_main_text(pages.where("false")).count() == 0


def test_malformed_pages_take_no_longer():
    cells = "<article><p>Before</p><table>" + "<tr><td>cell <td>next" * 10_000 + "</table><p>After</p></article>"
    pages = {
        "<p>text</p>" + "<div" * 250_000: "text",
        "<p>text</p>" + "<div class='x" * 80_000: "text",
        "<p>text</p>" + "<script " * 120_000: "text",
        "<div>" * 200_000 + "text": "text",
        "<p>it's <b title=it's>here</b> and 1 < 2</p>": "it's here and 1 < 2",
        cells: "\n".join(["Before", *["cell", "next"] * 10_000, "After"]),
    }
    started = time.process_time()
    for html, text in pages.items():
        assert main_text(html, None) == text
    assert time.process_time() - started < 30


def test_main_text_in_wrappers_named_after_layouts_and_topics():
    text = "<p>" + sentence(1, 40) + "</p><p>" + sentence(2, 40) + "</p>"
    kept = sentence(1, 40) + "\n" + sentence(2, 40)
    beside = "<div class='sidebar'>Archive</div><div class='comments'><article class='comment'>Me too</article></div>"
    for page in (  # invented pages
        f"<div class='content-sidebar-wrap'><article class='post category-advertising tag-social'>{text}</article>{beside}</div>",
        f"<div class='has-sidebar'><div class='post'>{text}</div>{beside}</div>",
        f"<main class='search'><div class='has-sidebar'>{text}</div>{beside}</main>",
        f"<article><div class='social'>{text}</div><div class='comments'>Me too</div></article>",
    ):
        assert main_text(f"<html><body>{page}</body></html>", None) == kept


def test_main_text_beside_unmarked_text(spark):
    rows = []
    for i in range(4):  # invented pages
        widget = "<div class='widget'><ul>" + "".join(f"<li><a href='/{j}'>{sentence(j, 12)}</a></li>" for j in range(20)) + "</ul></div>"
        post = f"<div class='post'><p>{sentence(50 + i, 60)}</p><div class='part'><p>{sentence(60 + i, 60)}</p></div></div>"
        rows.append((i, "http://b.example/", f"<body><div class='page'>{post}{widget}<div>Copyright B</div></div></body>"))
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: sentence(50 + i, 60) + "\n" + sentence(60 + i, 60) for i in range(4)}


@pytest.fixture(scope="module")
def rated(spark):
    """Invented texts: every third has a marked word, every fifth is junk."""
    rows = []
    for i in range(300):
        text = sentence(2000 + i, 40)
        text = text.replace(" ", "## ") if i % 5 == 0 else text
        rows.append((i, text + " grumblefish" if i % 3 == 0 else text, int(i % 3 == 0), 0 if i % 5 == 0 else 2))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, grade int")


def test_toxicity_on_held_out_texts(rated, docs, none):
    labels = rated.where("doc_id < 200").select("doc_id", "toxic")
    held_out = score_toxicity(rated, labels).join(rated.drop("text"), "doc_id").where("doc_id >= 200").collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in held_out)
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, labels.where("false")).collect())
    assert score_toxicity(none, labels).count() == 0


def test_toxicity_examples_that_share_a_rare_word(spark, rated):
    rows = [(r.doc_id, " ".join(w[:9] for w in r.text.split()) + " encyclopaedia", r.toxic) for r in rated.collect()]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(texts, texts.where("doc_id < 200").select("doc_id", "toxic")).collect()}
    assert all((found[i] >= 0.3) == (toxic == 1) for i, _, toxic in rows if i >= 200)


def test_grades_on_held_out_texts(rated, docs, none):
    ratings = rated.where("doc_id < 200").select("doc_id", "grade")
    held_out = grade_documents(rated, ratings, 3).join(rated.drop("text"), "doc_id").where("doc_id >= 200").collect()
    assert all((r.expected_grade > 1) == (r.grade == 2) for r in held_out)
    assert all(r.at_least[0] >= r.at_least[1] for r in grade_documents(docs, ratings, 3).collect())
    assert grade_documents(none, ratings, 3).count() == 0
