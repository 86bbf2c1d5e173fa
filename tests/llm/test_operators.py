"""Corpus operators against brute force, exact round trips and odd rows; all texts are made up."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logpulse.llm import extract, lattice, lines, mixing, overlap, packing, quality, shards, toxicity, urls
from logpulse.llm.common import python_ready
from logpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, key string, size string, doc string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("bel", "dor", "fin", "gas", "hut", "jon")]


@pytest.fixture(scope="module", autouse=True)
def ready(spark):
    python_ready(spark)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, source="s", lang="en"):
    """Rows with columns whose names operators use inside, too."""
    return spark.createDataFrame([(i, t, lang, source, "k", "z", "d") for i, t in enumerate(texts)], SCHEMA)


def groups_by_brute_force(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    rng, texts = random.Random(1), [None, "", " \n", "Ka", "ka", "ka lo"]
    for family in range(12):
        words = prose(family, rng.choice([6, 12, 40, 150])).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    found = overlap.near_duplicates(documents(spark, texts), shingle_words=width, percent=percent).collect()
    assert [(r["n_shingles"], r["component_id"]) for r in sorted(found)] == groups_by_brute_force(texts, width, percent)


def test_large_clusters_are_compared_without_many_copies_of_their_texts(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(overlap, "BITMAP_BLOCKS", 4)
    rng, texts, compared = random.Random(4), [], []
    common = prose(50, 60)
    for i in range(150):  # documents that share a passage, and near copies of one
        words = (prose(500 if i % 3 else i, 60) + " " + common).split()
        words[rng.randrange(len(words))] = f"w{i}"
        texts.append(" ".join(words))
    find = overlap._links_in_tiles
    monkeypatch.setattr(overlap, "_links_in_tiles", lambda all_texts, members, *rest: (
        compared.append(members.count()), find(all_texts, members, *rest))[1])
    found = overlap.near_duplicates(documents(spark, texts), shingle_words=3, percent=80).collect()
    assert [(r["n_shingles"], r["component_id"]) for r in sorted(found)] == groups_by_brute_force(texts, 3, 80)
    assert 0 < sum(compared) <= 3 * len(texts)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(1, 60), prose(1, 60), prose(2, 60), None])
    kept = overlap.one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == \
        {**dict.fromkeys(range(41), 0), **dict.fromkeys([1000, *range(100, 130)], 100)}


def test_similar_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 64))
    vectors = np.concatenate([centres + 0.2 * rng.standard_normal((40, 64)) for _ in range(5)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist())]
    odd = [(901, None), (902, []), (903, [0.0] * 64), (904, [None] + [1.0] * 63), (905, [float("nan")] * 64)]
    found = lattice.similar_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {r["vec_id"]: r for r in found.collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    truth = (units @ units.T >= 0.9).sum(1) - 1
    links = np.array([found[i]["n_links"] for i, _ in rows])
    assert (links <= truth).all() and links.sum() >= 0.95 * truth.sum() > 0
    assert found[900]["component_id"] == 0
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i, _ in odd)


def test_cells_of_a_vector_differ():
    units = np.random.default_rng(3).standard_normal((20_000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cells = np.sort(lattice.LatticeCells(8, 3, 0.9, 3)(units), axis=1)
    assert (cells[:, 1:] != cells[:, :-1]).all()


def test_nearest_lattice_point():
    points = np.random.default_rng(0).standard_normal((200, 8)) * 2
    found = lattice.nearest_e8(points)
    assert (found.sum(1) % 2 == 0).all() and (np.ptp(found % 1, axis=1) == 0).all()
    near = ((points - found) ** 2).sum(1)
    for root in lattice.e8_roots():
        assert (near <= ((points - found - root) ** 2).sum(1) + 1e-9).all()


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    texts = [f"{prose(i, 5)}\n Share this page \n\nend" if i < 12 else prose(i, 5) for i in range(40)]
    docs = documents(spark, texts + ["Share this page", None, ""]).union(documents(spark, ["Share this page\nx"], None))
    found = lines.drop_boilerplate_lines(docs).select("doc.*", "dropped_lines").collect()
    assert [r["text"] for r in found[:12]] == [f"{prose(i, 5)}\n" for i in range(12)]
    assert [r["text"] for r in found[12:]] == [*texts[12:], "Share this page", None, "", "Share this page\nx"]
    assert sum(r["dropped_lines"] for r in found) == 24


def test_lines_on_few_pages_of_a_site_go(spark):
    texts = [prose(i, 20) + "\nAll rights reserved" * (i < 4) for i in range(150)]
    found = lines.drop_boilerplate_lines(documents(spark, texts)).select("doc.text").collect()
    assert [r["text"] for r in found] == [prose(i, 20) for i in range(150)]


def test_a_large_group_of_near_copies_stays_whole(spark):
    shared = "\n".join(prose(i, 8) for i in range(5))
    copies = [f"{shared}\n{prose(100 + i, 8)}" for i in range(30)]
    found = lines.drop_boilerplate_lines(documents(spark, copies + [prose(200 + i, 20) for i in range(60)]))
    assert [r["text"] for r in found.select("doc.text").collect()[:30]] == copies


def test_quality_counters_and_verdicts(spark):
    clean = [prose(i, 80) for i in range(60)]
    noisy = " ".join(w + "$$%%&&" for w in prose(99, 80).split())
    counted = "a b c a b c  x\nfoo\nfoo\n \n \n#& a b c"
    rows = [r for r in quality.judge_quality(documents(spark, [*clean, noisy, "ka " * 90, counted, None])).collect()]
    assert all(r["kept"] for r in rows[:60]) and not any(r["kept"] for r in rows[60:])
    assert [r["base_failed"] for r in rows[60:]] == [False, True, True, True]
    assert rows[62][1:6] == (13, 18, 2, 1, 9) and rows[63][1:6] == (0, 0, 0, 0, 0)


def test_texts_are_read_once_where_only_good_documents_are_kept(spark, capsys):
    quality.judge_quality(documents(spark, [prose(1, 80)])).where("kept").select("doc.*").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_strung_together_words_and_other_languages_are_rejected(spark):
    def joined(seed, size, between):
        words = prose(seed, 80).split()
        return between.join(" ".join(words[i:i + size]) for i in range(0, 80, size))

    clean = [joined(i, 4, " the ") for i in range(60)]
    strung = [joined(i, 2, " | ") for i in range(60, 64)]
    docs = documents(spark, [*clean, *strung, joined(64, 4, " der ")]).union(
        documents(spark, [clean[0], strung[0]], lang=None))
    kept = [r["kept"] for r in quality.judge_quality(docs).collect()]
    assert kept == [True] * 60 + [False] * 5 + [True, False]


def test_mix_meets_every_target_and_repeats(spark):
    docs = documents(spark, [prose(i, 5 + i % 40) for i in range(300)], "a")
    for source, n in (("b", 80), (None, 60), ("c", 3)):
        docs = docs.union(documents(spark, [prose(i, 30) for i in range(n)] + [None], source))
    mixed = mixing.mix_sources(docs).withColumn("taken", F.col("size") * F.col("copies") + F.col("part"))
    sums = mixed.groupBy("doc.source").agg(F.sum("taken"), F.max("target"), F.max("source_size")).collect()
    assert all(int(target) == taken and target <= 2 * size for _, taken, target, size in sums)
    assert abs(sum(r[2] for r in sums) - 1.5 * sum(r[3] for r in sums)) < 1e-6
    assert mixed.where("taken > 2 * size").count() == 0
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs).withColumn(
        "taken", F.col("size") * F.col("copies") + F.col("part")).collect()))
    text = mixing.mixed_documents(docs)
    assert text.columns == docs.columns
    assert text.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r[1] for r in sums)


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    rows = documents(spark, [prose(i, 3) for i in range(203)]).repartition(5)
    found = shards.shuffle_into_shards(rows).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [25] * 5 + [26] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r["row"]["doc_id"] for r in found) == list(range(203))
    assert shards.shuffle_into_shards(rows.limit(0)).count() == 0


def test_hypergeometric_draws_have_the_right_mean():
    rng = np.random.default_rng(0)
    draws = [shards.draw_hypergeometric(300, 1000, 50, rng) for _ in range(4000)]
    assert abs(np.mean(draws) - 15) < 0.25 and abs(np.var(draws) - 50 * .3 * .7 * 950 / 999) < 0.9


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    texts = ["It's ÉTÉ, don't! 12.5 foo-bar... 日本語 ½", None, "", prose(5, 6000), *[prose(i, i * 7) for i in range(90)]]
    pieces = packing.pack_documents(documents(spark, texts).repartition(4), path).collect()
    encode, found = Tokenizer.from_file(path).encode, defaultdict(dict)
    for p in pieces:
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"]
        found[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
    for i, text in enumerate(texts):
        joined = [token for start in sorted(found[i]) for token in found[i][start]]
        assert joined == [*encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    ends = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    # No sequence is too long, and no two are left that would fit into one.
    assert max(ends.values()) <= 4096 < sum(sorted(ends.values())[:2])


def test_placement_equals_a_plain_version(spark):
    """Two open windows of 50 tokens: best fit, the fullest one closed for good."""
    size, places, texts = 50, 2, [prose(i, 1 + i * 7 % 23) for i in range(80)]
    pieces = packing.pack_documents(documents(spark, texts).coalesce(1), packing.default_tokenizer(), size=size, places=places)
    found = {(p["doc_id"], p["start"]): (p["sequence_id"], p["offset"]) for p in pieces.collect()}
    lengths = {(p["doc_id"], p["start"]): p["length"] for p in pieces.collect()}
    windows, still_open, placed = [], [], {}
    for piece in sorted(lengths):
        fitting = [w for w in still_open if windows[w] + lengths[piece] <= size]
        if fitting:
            window = max(fitting, key=lambda w: windows[w])
        else:
            if len(still_open) == places:
                still_open.remove(max(still_open, key=lambda w: windows[w]))
            window = len(windows)
            windows.append(0)
            still_open.append(window)
        placed[piece] = (window, windows[window])
        windows[window] += lengths[piece]
        if windows[window] == size:
            still_open.remove(window)
    # Of the windows left open, one may have moved into the other.
    final = {piece: place for piece, place in placed.items() if place[0] not in still_open}
    assert len(final) > 60 and {piece: found[piece] for piece in final} == final


def test_ids_of_a_batch_equal_the_tokenizer():
    from tokenizers import Tokenizer

    encode, batch = Tokenizer.from_file(packing.default_tokenizer()).encode, packing.BatchTokenizer(packing.default_tokenizer(), 20)
    rng = random.Random(3)
    parts = ["It's", "ÉTÉ", "don't", "12.5", "foo-bar", "...", "日本", "½", "İ", "e\u0301", "!?", "a", "B", "'s", "-", "\u00a0", "\x0b", "\n",
             " ", " ", " ", ".", ",", "<|endoftext|>", "Kelvin K", "ß", "ẞ"]
    for _ in range(6):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)] + [None]
        ids, bounds = batch(pa.array(texts))
        for text, first, last in zip(texts, bounds, bounds[1:]):
            assert ids[first:last].tolist() == encode(text or "", add_special_tokens=False).ids, text
    assert 0 < len(batch.known) <= 20


def test_rules_and_aliases_of_urls(spark):
    canonical = '<link href="http://bad.net/fr/1" rel="canonical">'
    pages = [("http://News.Example.com/en/a?x", None), ("http://www.example.com/en/a", ""), ("http://x.net/es/", ""),
             ("http://other.org/1#top", canonical), ("http://www.other.org/1/", ""), ("http://free.org/2", ""),
             (None, canonical), ("no url", ""), ("http://a.com", "")]
    rows = urls.judge_urls(spark.createDataFrame([*pages, ("http://bad.net/fr/1", "")], "url string, html string"))
    found = {r["page"]["url"]: (r["host"], r["rule"], r["verdict"]) for r in rows.collect()}
    assert list(map(found.get, [u for u, _ in pages])) == [
        ("news.example.com", "example.com/en/", "block"), ("www.example.com", "www.example.com/en/", "allow"),
        ("x.net", "net/es/", "block"), ("other.org", None, "block"), ("www.other.org", None, "block"),
        ("free.org", None, "allow"), ("", None, "allow"), ("", None, "allow"), ("a.com", None, "allow")]


def test_queries_name_pages_and_relative_links_lead_on(spark):
    def link(target):
        return f'<link rel=canonical href="{target}">'

    pages = [("http://shop.org/item?id=1", link("http://bad.net/fr/1")), ("http://shop.org/item?id=2", ""),
             ("http://bad.net/a/b", link("/fr/2")), ("http://bad.net/fr", link("fr/3#x")), ("http://good.org/c", link("//bad.net/es/")),
             ("http://good.org/d", link("mailto:me")), ("nowhere", link("/fr/2"))]
    rows = urls.judge_urls(spark.createDataFrame(
        [*pages, *[(f"http://bad.net/{end}", "") for end in ("fr/1", "fr/2", "fr/3", "es/")]], "url string, html string"))
    found = {r["page"]["url"]: r["verdict"] for r in rows.collect()}
    assert [found[u] for u, _ in pages] == ["block", "allow", "block", "block", "block", "allow", "allow"]


def test_lines_without_a_word_stay(spark):
    texts = [f"def {prose(i, 12)}" + "\n{\n}\nShare this" for i in range(40)]
    found = lines.drop_boilerplate_lines(documents(spark, texts)).select("doc.text").collect()
    assert [r["text"] for r in found] == [text.removesuffix("\nShare this") for text in texts]


@pytest.mark.parametrize("page,text", [
    ('<div class="layout has-sidebar"><article><p>Story here</p></article><div class="sidebar">Other news</div></div>', "Story here"),
    ('<article><p class="promo">Buy now<p>Story here<p>goes on</article>', "Story here goes on"),
    ('<article><div class="article-header"><h1>Headline</h1></div><p>Story here</p></article>', "Headline Story here"),
    ('<article><ul><li class="ad">Buy<li>First point<li>second</ul></article>', "First point second"),
])
def test_marks_around_and_inside_an_article(page, text):
    assert extract.main_text(page, extract.trained_tree()) == text


def test_link_density_alone_changes_a_verdict():
    words = " ".join(prose(1, 40).split())
    page = "<div>{}</div><div>" + prose(2, 70) + "</div>"
    tree = extract.trained_tree()
    assert words in extract.main_text(page.format(words), tree)
    assert words not in extract.main_text(page.format(f"<a href=x>{words}</a>"), tree)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies on this site.</div><article><h1>A &amp; B</h1><p>To.</p>
      <p>Some <b>bo</b>ld\n text<br>here<p>Next &eacute;<div id="comments"><p>First comment here!</p></div></article>
      <aside>Also read this</aside><form>Your mail</form><footer>&copy; us</footer></body></html>"""
    tree = extract.trained_tree()
    assert extract.main_text(page, tree) == "A & B To. Some bold text here Next é"
    assert [extract.main_text(p, tree) for p in (None, "", "<p", "<article><p>cut &am")] == ["", "", "", "cut &am"]


def test_block_max_search_is_exact():
    rng = np.random.default_rng(4)
    examples = [(Counter(rng.integers(0, 40, rng.integers(0, 6)).tolist()), int(rng.random() < 0.3)) for _ in range(900)]
    idf = 1 + rng.random(40)
    index = toxicity.BlockMaxIndex(examples, idf)

    def dense(counts):
        vector = np.array([(1 + np.log(counts[t])) * idf[t] if counts[t] else 0 for t in range(40)])
        return vector / np.linalg.norm(vector)

    distinct = {tuple(sorted(counts.items())) for counts, _ in examples if counts}
    vectors = np.array([dense(Counter(dict(items))) for items in distinct])
    assert index.size == len(distinct) and index.labels.sum() + sum(index.without) == 900
    for counts, _ in examples[:200]:
        if counts:
            _, cosines = index.nearest(index.vector(counts), 15)
            truth = np.sort(vectors @ dense(counts))[::-1][:15]
            assert np.allclose(cosines, truth[truth > 0])


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, [prose(1, 30), None])
    labels = spark.createDataFrame([(0, None), (1, 7)], "doc_id long, toxic int")
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score_toxicity(docs, labels).collect())


def test_toxicity_on_held_out_rows(spark):
    bad = [i % 4 == 0 for i in range(400)]
    texts = [prose(i, 30) + (" you grumblefoots!" if b else "") for i, b in enumerate(bad)]
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad) if i < 300] + [(5, None)],
                                   "doc_id long, toxic int")
    docs = documents(spark, texts).union(documents(spark, [None]).withColumn("doc_id", F.lit(999).cast("long")))
    scores = {r["doc"]["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == bad[i] for i in range(300, 400)) and scores[999] < 0.5


def test_pipeline_runs_on_stored_tables(spark, data_dir):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert pieces.count() > 50 and pieces.where("octet_length(ids) <> 4 * length").count() == 0


def test_stems_and_length_of_a_text_count_as_terms():
    assert toxicity.word_terms("(Grumbling!)") == ("grumbling", "grum*", "grumb*", "grumbl*", "grumbli*")
    assert toxicity.word_terms("grum") == ("grum",)
    assert toxicity.word_terms("--") == ()
    count = toxicity.TermCounter(["grum*", "grumbling"])
    assert count("grumbling grumbles, again") == {0: 2, 1: 1, 2: 3}
    assert not count("nothing of the kind") and not count("") and not count(None)
