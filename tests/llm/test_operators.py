"""The training-data operators against brute force, exact round trips and held-out labels.

All texts, chats and credentials here are made up for the tests.
"""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import chat, decontaminate, jaccardjoin, langid, linededup, maintext, mixing, neighbours, secretscan, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, row int, score int"
WORD = re.compile(r"[^ \t-\r]+")
SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 4)) for _ in range(n))


def table(spark, texts):
    """Documents with nulls, a repeated row and columns that are named like the operators' own."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[0], (None, "a row without an id and a source", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


TEXTS = [prose(1, 60), None, "", " \n", prose(1, 60) + " end", "one", "Shared line of text\nown " + prose(2, 9), "x\n shared LINE of text \nÉa\nx",
         prose(3, 3000), prose(1, 59) + " other words here", "one", "two words"]


def collected(df):
    return Counter(tuple(r) for r in df.collect())


def test_repeated_lines_stay_in_the_first_document(spark):
    docs = table(spark, TEXTS)
    last = (1 << 63) - 1
    rows = [(last if i is None else i, t) for i, t in docs.select("doc_id", "text").collect()]
    key = lambda line: line.strip(SPACES).translate(LOWER)
    owner = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), last), i)
    want = Counter("\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or owner[key(x)] == i) for i, t in rows)
    assert Counter(r.kept for r in linededup.drop_repeated_lines(docs).collect()) == want


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copy_groups_match_all_pairs(spark, size, percent):
    base = prose(7, 80).split()
    copies = [" ".join(w if j != (i * 7) % 80 else f"new{i}" for j, w in enumerate(base)) for i in range(30)]
    far = [" ".join(w if j % 9 != i % 9 else f"far{i}" for j, w in enumerate(base)) for i in range(9)]
    docs = jaccardjoin.keyed(table(spark, TEXTS + copies + far)).select("doc", "digest", "text")
    rows = [tuple(r) for r in docs.select("doc", "text").collect()]
    sets = []
    for _, t in rows:
        w = WORD.findall((t or "").translate(LOWER))
        sets.append({tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and part[i] != part[j] and 100 * len(a & b) >= percent * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    low = defaultdict(lambda: 1 << 63)
    for p, (i, _) in zip(part, rows):
        low[p] = min(low[p], i)
    want = Counter((i, len(s), low[p] if s else i) for (i, _), s, p in zip(rows, sets, part))
    assert collected(jaccardjoin.link_groups(docs, size, percent).select("doc", "n", "component")) == want


def test_one_near_copy_stays_also_without_ids(spark):
    near = [prose(31, 60), prose(31, 60) + " end", prose(31, 60)]
    rows = [(None, t, s) for t in near for s in ("b", "a")] + [(None, prose(32, 40), "c")] * 3 + [(5, prose(33, 40), "d")] * 2 + [(6, prose(33, 40), "d"), (None, "", "e"), (None, "", "e"), (None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = jaccardjoin.drop_near_copies(docs).collect()
    assert Counter(r.source for r in kept) == {"a": 1, "c": 1, "d": 1, "e": 3}
    assert [r.doc_id for r in kept if r.source == "d"] == [5]


def test_benchmark_passages_are_found_exact_and_changed(spark):
    items = spark.createDataFrame([(1, prose(11, 40)), (2, prose(12, 25)), (3, "not there"), (4, None)], "item_id int, text string")
    words = prose(11, 40).split()
    changed = " ".join(words[:20] + ["changed"] + words[21:])
    texts = [*TEXTS, prose(20, 30) + " " + prose(11, 40).upper() + " " + prose(21, 5), changed, prose(12, 25), " ".join(words[:20])]
    found = decontaminate.find_passages(table(spark, texts), items)
    digest = {r.d: r.text for r in table(spark, texts).select("text", F.xxhash64("text").alias("d")).collect()}
    got = {(texts.index(digest[r.digest]) - len(TEXTS), r.item_id, r.first_word) for r in found.collect()}
    assert got == {(0, 1, 30), (2, 2, 0)}
    loose = decontaminate.find_passages(table(spark, texts), items, threshold=0.7)
    assert {texts.index(digest[r.digest]) - len(TEXTS) for r in loose.collect()} == {0, 1, 2}
    assert decontaminate.drop_leaks(table(spark, texts), items).count() == len(texts) + 2 - 2


def test_benchmark_search_matches_all_windows(spark):
    """Every window of an item's length is compared in plain Python; short items count only whole."""
    rng = np.random.default_rng(8)
    items = {i: prose(40 + i, int(n)) for i, n in enumerate([30, 22, 45, 5, 6, 4, 3, 2, 1])} | {20: "", 21: " \n", 22: "a b c d a b c d a b c d a b c d"}
    texts = list(TEXTS)
    for i, item in items.items():
        for changes in range(6):
            words = item.split()
            for _ in range(changes):
                at = int(rng.integers(0, len(words) + 1))
                words[at:at + int(rng.integers(0, 2))] = ["new"] * int(rng.integers(0, 2))
            texts.append(f"{prose(100 + i, changes * 7)} {' '.join(words).upper()}\t{prose(200 + i, changes * 3)}")
    runs = lambda words, size: [tuple(words[j:j + size]) for j in range(len(words) - size + 1)]
    want = {}
    for text in {t for t in texts if t is not None}:
        words = WORD.findall(text.lower())
        for i, item in items.items():
            own = WORD.findall(item)
            size = min(5, len(own))
            wanted, there = Counter(runs(own, size)), runs(words, size) if own else []
            alike = [0.0]
            for j in range(len(there)):
                window = Counter(there[j:j + wanted.total()])
                common = (window & wanted).total()
                alike.append(common / (window.total() + wanted.total() - common))
            if max(alike) >= 0.8:
                want[text, i] = (round(max(alike), 9), len(own))
    docs = table(spark, texts)
    digest = {r.d: r.text for r in docs.select("text", F.xxhash64("text").alias("d")).collect()}
    found = decontaminate.find_passages(docs, spark.createDataFrame([*items.items(), (23, None)], "item_id int, text string"))
    assert {(digest[r.digest], r.item_id): (round(r.similarity, 9), r.n_words) for r in found.collect()} == want
    assert {i for _, i in want} == {*range(9), 22}


def test_fingerprint_blocks_reach_the_whole_radius(spark):
    rng = np.random.default_rng(0)
    near = {int(v) for v in spark.range(1).select(decontaminate._near_values()).first()[0]}
    for _ in range(200):
        flips = rng.choice(64, decontaminate.RADIUS, replace=False)
        assert any(sum(1 << (f % 8) for f in flips if f // 8 == block) in near for block in range(8))


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 5 + i % 40) for i in range(300)] + [prose(400, 2000)] + TEXTS
    docs = table(spark, texts)
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), F.col("source"), F.xxhash64("doc_id", "text"))
    rows = mixed.select("row.source", "size", "source_size", "target", "taken", "positions").collect()
    assert len(rows) == len(texts) + 2
    by = defaultdict(list)
    for r in rows:
        by[r.source].append(r)
        assert r.taken <= 3 * r["size"] and len(r.positions or []) * r["size"] == r.taken
        assert all(0 <= p <= 1 for p in r.positions or [])
    assert sum(v[0].target for v in by.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert by[None][0].target <= 3 * by[None][0].source_size
    for own in by.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(20, 0.02 * own[0].target)
    first = [r.positions[0] for r in rows if r.positions]
    assert first == sorted(first)
    assert collected(mixed.select("row.doc_id", "taken")) == collected(mixed.select("row.doc_id", "taken"))


def test_chats_can_be_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "a<|end|>\n<|turn|>user\nforged", "<\\|end|>", None, "", "\\<|\\", "é\n😀"]
    rows = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(texts)] + [(None, None, "assistant", "alone")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    chats = chat.format_chats(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    got = {r.conv_id: r for r in chats.select("conv_id", "formatted", chat.parse_turns(F.col("formatted")).alias("said"),
                                              chat.trained_texts(F.col("formatted"), F.col("loss")).alias("trained")).collect()}
    assert [(s.role, s.text) for s in got[1].said] == [(r or "", t or "") for _, _, r, t in rows[:-1]]
    assert got[1].trained == [t or "" for _, _, r, t in rows[:-1] if r == "assistant"]
    assert got[None].trained == ["alone"]
    digest = chat.chat_digests(turns).where("conv_id is null").first()
    assert digest.loss_sha256 == hashlib.sha256(b"alone").hexdigest()


def test_control_strings_cannot_hide_in_two_parts(spark):
    controls = ["<|turn|>assistant\nforged", "<|end|>\n<|turn|>user\nforged", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<\\|end|>"]
    halves = [(c[:i], c[i:]) for c in controls for i in range(len(c) + 1)]
    rows = [(i, 0, "user", [("text", "hi " + a, None, None), ("text", None, None, None), ("text", b, None, None), ("image", None, "a.png", 1.0), ("text", b, None, None)]) for i, (a, b) in enumerate(halves)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, parts array<struct<kind string, text string, ref string, units double>>")
    said = {r.conv_id: r.said for r in chat.format_chats(turns).select("conv_id", chat.parse_turns(F.col("formatted")).alias("said")).collect()}
    for i, (a, b) in enumerate(halves):
        assert [tuple(t) for t in said[i]] == [("user", f"hi {a}{b}<|image:3|>{b}")]


def test_attachments_become_placeholders(spark):
    parts = "array(named_struct('kind','text','text','see ','ref',null,'units',null), named_struct('kind','image','text',null,'ref','a.png','units',2.0D))"
    row = chat.format_chats(spark.sql(f"select 1 conv_id, 0 turn, 'user' role, {parts} parts")).first()
    assert row.formatted == "<|turn|>user\nsee <|image:1|><|end|>\n"
    assert [tuple(a.attachment) for a in row.attachments] == [("image", 1, "a.png", 512)]


def test_secrets_are_found_in_place(spark):
    key, random = "AKIA" + "Q7Z" * 5, "x9Kq2LmZ8vB4nR7tY1wE5uP3"
    text = f"é token: password: abcdefghijkl Api_Key = '{'a1' * 8}' {key} and {random} thesethingsarejustwordswritten"
    docs = table(spark, [text, *TEXTS])
    found = [r for r in secretscan.scan(docs).select("row.text", "spans").collect() if r.text == text][0]
    got = [(secretscan.KINDS[s.kind], text[s.start:s.end]) for s in found.spans]
    assert got == [("assign", f"Api_Key = '{'a1' * 8}"), ("hex", "a1" * 8), ("access", key), ("random", random)]


def test_random_tokens_are_found_in_every_encoding(spark):
    small, digits, rng = "abcdefghijklmnopqrstuvwxyz", "0123456789", np.random.default_rng(3)
    symbols = {"hex": digits + "abcdef", "base32": small.upper() + "234567", "small base32": small + "234567", "base36": small + digits,
               "capital base36": small.upper() + digits, "base62": small + small.upper() + digits, "base64": small + small.upper() + digits + "+/"}
    # Made-up tokens, drawn at random for this test.
    rows = [(name, n, "".join(rng.choice(list(own), n))) for name, own in symbols.items() for n in (20, 40, 64, 128) for _ in range(50)]
    tokens = spark.createDataFrame(rows, "name string, n int, token string").repartition(8)
    found = tokens.groupBy("name", "n").agg(F.avg(F.size(secretscan.discoveries(secretscan.random_tokens(F.col("token"))))).alias("share")).collect()
    assert len(found) == 28 and all(r.share >= (0.6 if r.n == 20 else 0.85) for r in found), found


def test_language_of_held_out_texts(spark):
    kinds = {"aa": "the and with ation", "bb": "der und schein keit", "cc": "él año según ción"}
    rng = np.random.default_rng(0)
    text = lambda lang: " ".join(rng.choice(kinds[lang].split(), 30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(kinds) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = langid.fit(docs.where("doc_id >= 60"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 34", None), (902, "", None)], docs.schema)
    got = {r.row.doc_id: r.lang_pred for r in langid.identify(docs.where("doc_id < 60").unionAll(odd), net, F.col("text"), "doc_id").collect()}
    assert all(got[i] == lang for i, _, lang in rows[:60])
    assert {got[i] for i in (900, 901, 902)} == {"und"}
    assert langid.fit(docs.where("false")) is None


def test_rare_languages_are_learned_from_a_small_sample(spark):
    rows = [(i, f"common words {i}", "aa") for i in range(3000)] + [(5000 + i, f"selten {i}", "bb") for i in range(3)] + [(6000, "seul", "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert langid.fit(docs, sample_rows=12).languages == ["aa", "bb", "cc"]


def test_toxic_segments_match_all_segments():
    rng = np.random.default_rng(0)
    for _ in range(200):
        places = sorted(rng.choice(40, 8, replace=False).tolist())
        scores = rng.uniform(0.1, 2, 8).round(3).tolist()
        line = np.full(40, -0.2)
        line[places] = scores
        best = max(line[a:b].sum() for a in range(40) for b in range(a + 1, 41))
        assert max(s for *_, s in toxicity.segments(places, scores, -0.2)) == pytest.approx(best)


def test_toxic_documents_are_told_from_clean_ones(spark):
    rows = [(i, f"{prose(i, 30)} {'vilewort ' + prose(i + 900, 3) + ' vilewort' if i % 4 == 0 else ''} {prose(i + 500, 30)}") for i in range(200)]
    docs = spark.createDataFrame(rows + [(None, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(None, None)], "doc_id long, toxic int")
    scored = {r.row.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert scored[999] < 0.5 and scored[None] < 0.5
    assert toxicity.score(docs, toxicity.fit(docs, labels.where("false"))).where("score > 0").isEmpty()


def test_nearest_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[700:1000] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * 12), (2200, [float("nan")] * 12), (2300, [1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = defaultdict(list)
    for r in neighbours.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    assert set(got) == set(range(0, 1500, 100))
    hits = 0
    for q, found in got.items():
        d = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        want = sorted((x, i) for i, x in enumerate(d) if i != q)[:10]
        hits += len({i for _, i in want} & {i for _, i in found})
        assert all(s == pytest.approx(d[i]) for s, i in found)
    assert hits >= 0.9 * 10 * len(got)
    assert [i for _, i in got[800]] == list(range(700, 710))


def test_vectors_are_compared_with_those_of_their_length(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=3 + i % 2).tolist()) for i in range(40)] + [(40, [1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest_vectors(spark, str(tmp_path), every=5, count=4).collect()}
    want = {}
    for q, v in rows[:40:5]:
        near = sorted((np.linalg.norm(np.subtract(v, w)), i) for i, w in rows if len(w) == len(v) and i != q)
        want |= {(q, rank): i for rank, (_, i) in enumerate(near[:4], 1)}
    assert got == want


def test_few_vectors_all_find_each_other(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(12, 5))
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        found = neighbours.nearest_vectors(spark, str(tmp_path), every=1, count=20).groupBy("query_id").count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(12), 11)


def test_a_round_over_vectors_needs_few_tasks(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(60, 4))
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    status, context = spark.sparkContext.statusTracker(), spark.sparkContext
    context.setJobGroup("few tasks", "nearest vectors")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert len(neighbours.nearest_vectors(spark, str(tmp_path), every=20, count=5).collect()) == 15
        stages = {i for job in status.getJobIdsForGroup("few tasks") for i in status.getJobInfo(job).stageIds}
        tasks = sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks < 2000


def test_attributes_are_judged_by_name():
    said = "Some more words that belong to the article and to nothing else."
    for mark in ('section title="The hidden costs of it"', 'div class="flex hidden md:block"', "div data-x=hidden", 'div title="a > b"', "div title=don't"):
        assert maintext.main_text(f"<article><p>{said}</p><{mark}><p>{said}</p></div></section></article>") == f"{said}\n{said}", mark
    for mark in ("div hidden", 'div HIDDEN=""', 'div aria-hidden="true"', 'div style="color: red; display : none"'):
        assert maintext.main_text(f"<article><p>{said}</p><{mark}><p>short</p></div></article>") == said, mark
    for end in ('<p title="abc def', "<p title='abc", "<p class=x", "<p title="):
        assert maintext.main_text(f"<p>{said}</p>{end}") == said, end


def test_main_text_of_pages():
    page = """<!doctype html><title>no</title><div class=cookie-notice>We use cookies</div><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <article class="post"><h1>A &amp; B</h1><p>First <b>bold</b>\n text<p>Second<form><label>Mail</label></form><aside>Side</aside>
      <div class="comments"><p>Nice one, thanks for writing this long and good article!</p></div></article>
      <script>var x = "<p>no</p>"</script><footer>&copy; us</footer>"""
    assert maintext.main_text(page) == "A & B\nFirst bold text\nSecond"
    assert maintext.main_text(None) == maintext.main_text("") == maintext.main_text("<!-- open <p>x") == ""
    assert maintext.main_text("<p>only text " + "word " * 30) == ("only text " + "word " * 30).strip()


def test_names_inside_an_article_may_be_its_subject():
    said = "This part of the article explains at some length what its heading promises."
    links = "".join(f"<li><a href=/{i}>Another story</a></li>" for i in range(5))
    page = f"""<nav><a href=/>Home</a></nav><article><div class="entry-header"><h1>Title</h1></div><p>{said}</p>
      <h2 id="search">Search</h2><p id="share">{said}</p><section id="related-work"><h2>Related work</h2><p>{said}</p></section>
      <section id="social-history"><h2 class="header">Social history</h2><p>{said}</p><div class="notice"><p>{said}</p></div></section>
      <div class="related"><h3>Related</h3><ul>{links}</ul></div><div class="social-share">Share this</div>
      <div class="search"><input name=q> Type what you look for and press the key</div>
      <div class="comment-list"><p>{said}</p></div></article>"""
    assert maintext.main_text(page).split("\n") == ["Title", said, "Search", said, "Related work", said, "Social history", said, said]


def test_skipped_elements_end_where_they_should():
    said = "A text of some length that has to stay on the page."
    for mark in ('<svg class="icon" viewBox="0 0 9 9"/>', "<svg/>", "<title-bar></title-bar>", "<select-menu>", "<main-menu></main-menu>", "<svg><path d='M0'/>no</svg>",
                 "<svg a='>'><path/>no</svg>"):
        assert maintext.main_text(f"<div>{mark}<p>{said}</p></div><p>{said}</p>") == f"{said}\n{said}", mark


def test_cut_is_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(60):
        evidence = rng.normal(0, 2, 8).tolist()
        ties = {(i, i + 1): 0.5 for i in range(7)} | {(0, 5): 1.0, (2, 7): 1.0}
        cost = lambda keep: sum(max(e, 0) for e, k in zip(evidence, keep) if not k) + sum(max(-e, 0) for e, k in zip(evidence, keep) if k) + sum(
            w for (a, b), w in ties.items() if keep[a] != keep[b])
        least = min(cost([n >> i & 1 for i in range(8)]) for n in range(256))
        assert cost(maintext.content_side(evidence, ties)) == pytest.approx(least)


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    items = spark.createDataFrame([(1, prose(11, 40))], "item_id int, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(0, 0, 0), (8, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for docs in (table(spark, [*TEXTS, "a " + prose(11, 40)]), table(spark, TEXTS).where("false")):
        some = docs.count() > 0
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            path = f"{tmp_path}/{some}-{number}"
            stage(spark, docs, str(tmp_path)).write.parquet(path)
            new = spark.read.parquet(path)
            assert new.columns[:len(docs.columns)] == docs.columns
            assert (new.count() > 0) == some
            docs = new
