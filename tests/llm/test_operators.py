"""Each operator on small rows built here, with nulls, empty texts, repeated rows,
ties and extra columns. All texts and personal data are made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.llm import decontaminate, html_blocks, jaccard_join, kneser_ney, mixing, quality_rules, sharding, surrogates, url_filter, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, node string"


def prose(n, seed, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(5 + i * 3, i) for i in range(120)] + [None, "", " \n", "word", "é" * 5000] + ["the same text again"] * 60
    made = documents(spark, texts)
    return made.union(made.limit(1)).union(spark.createDataFrame([(None, "no id", None, None, None, None, None)], SCHEMA)).cache()


def test_shards_have_near_equal_bytes_and_gapless_slots(docs):
    rows = sharding.shard_by_bytes(docs, 5).toPandas()
    assert len(rows) == docs.count()
    sizes = rows.groupby("shard")["size"].sum()
    largest = rows["size"].max()
    assert sizes.max() - sizes.min() <= 2 * largest
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert rows.loc[rows.doc_id == 124, "size"].item() == 10008
    assert sharding.shard_by_bytes(docs.limit(0), 5).count() == 0


def test_large_groups_of_copies_stay_in_one_shard(spark):
    # Groups of 4 to 40 percent of a shard, one larger than a shard, and single texts.
    texts = [t for i in range(25) for t in [prose(20, i)] * (3 + i)] + [prose(20, 99)] * 130 + [prose(20, 100 + i) for i in range(200)]
    rows = sharding.shard_by_bytes(documents(spark, texts), 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.05 * sizes.mean()
    spans = rows.groupby("text_crc32")["shard"].nunique()
    assert len(spans[spans > 1]) == 1 and rows.groupby("text_crc32").size()[spans > 1].item() == 130
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))


def test_longest_url_rule_wins(spark):
    urls = ["http://WWW.Example.com/en/1?q#f", "https://a.example.com/en/", "http://example.com/EN/", "http://x.net/es/a", "http://x.net/es", "http://com", None, "no scheme/en/", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls + urls[:1])], "page_id long, url string, host string")
    rules = spark.createDataFrame(url_filter.RULES + [("block", None, "/")], "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.apply_rules(pages, rules, carry=("page_id",)).collect()}
    assert got[0] == got[9] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block")
    assert [got[i][2] for i in range(2, 9)] == ["com/", "net/es/", None, None, None, None, "com/"]
    assert got[6] == got[7] == ("", "", None, "allow")


def test_bloom_filter_passes_every_listed_url(spark):
    listed = spark.range(3000).select(F.lit("block").alias("verdict"), F.concat(F.lit("h"), "id", F.lit(".org")).alias("host"), F.lit("/a").alias("path"))
    pages = spark.range(6000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), "id", F.lit(".org/ab")).alias("url"))
    got = url_filter.apply_rules(pages, listed, carry=("page_id",))
    assert got.where("verdict = 'block'").count() == got.where("page_id < 3000 and verdict = 'block'").count() == 3000


def test_main_text_is_found_without_telling_names():
    # Made-up pages: two columns, a table layout, and an article with a caption.
    story = ["The harbour was quiet when the first boats came back, and nobody on the pier said much about the night before.", "Later that week the council met to talk about the broken wall and who would have to pay for mending it.", "Most of those who spoke had lived there for years and remembered the last great storm very well."]
    links, tail = ["Home", "About us", "Contact"], ["Privacy", "All rights reserved"]
    tags = lambda tag, texts: "".join(f"<{tag}>{t}</{tag}>" for t in texts)
    columns = f'<body><div class="row"><div class="col-md-8"><h1>Quiet harbour</h1>{tags("p", story)}</div><div class="col-md-4"><ul>{tags("li", links)}</ul></div></div><div>{tags("p", tail)}</div></body>'
    table = f'<body><table><tr>{tags("td", links)}</tr></table><table><tr><td><h1>Quiet harbour</h1>{tags("p", story)}</td></tr></table><table><tr>{tags("td", tail)}</tr></table></body>'
    caption = f'<body><nav><ul>{tags("li", links)}</ul></nav><article><h1>Quiet harbour</h1><p>{story[0]}</p><figure><img src="a.png"><figcaption>Boats at the pier</figcaption></figure>{tags("p", story[1:])}</article><footer>{tags("p", tail)}</footer></body>'
    model = html_blocks.trained_labeller()
    for page, want in ((columns, ["Quiet harbour", *story]), (table, ["Quiet harbour", *story]), (caption, ["Quiet harbour", story[0], "Boats at the pier", *story[1:]])):
        blocks = html_blocks.page_blocks(page)
        (kept,) = model.label([html_blocks.block_vectors(blocks)])
        assert [text for (_, text), main in zip(blocks, kept) if main] == want


def test_text_counts_against_plain_loops():
    text = "a b c a b c\nx #y\n\nx #y\n|  z z"
    n_words, chars, symbols, lines, repeated, classes, _ = quality_rules.text_counts(text, "en")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    assert (n_words, chars, symbols, lines, repeated) == (len(words), sum(map(len, words)), 3, 1, len(inside))
    assert sum(classes) == len(text)


def test_quality_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(1)
    common = quality_rules.COMMON_WORDS["en"]
    clean = lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else f"{'abcdefgh'[rng.randrange(8)]}{'aeiou'[rng.randrange(5)]}nt{rng.choice('aeiou')}l" for _ in range(200))
    texts = [clean() for _ in range(60)] + [clean().upper().replace(" ", "!! "), "one two " * 100, None, "", "short text"]
    got = [r.kept for r in quality_rules.judge(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [True] * 60 + [False] * 5


def test_perplexity_rejects_shouting_and_keeps_prose(spark):
    texts = [prose(60, i).replace("w", "wo") for i in range(80)] + [prose(60, 99).upper().replace(" ", "%% ") + "@@##", None, ""]
    made = documents(spark, texts)
    got = kneser_ney.score(made, made.where("doc_id < 60").union(made.limit(2)).select("doc_id")).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [True] * 80 + [False, True, True]
    assert all(r.kept for r in kneser_ney.score(made, made.limit(0).select("doc_id")).collect())


def test_repeated_words_are_unlike_prose(spark):
    # Made-up sentences, and junk that says one word again and again.
    rng = random.Random(3)
    sentence = lambda: " ".join([rng.choice(["The", "A"]), *(f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(8))]) + "."
    made = documents(spark, [" ".join(sentence() for _ in range(12)) for _ in range(600)] + ["The " * 100, "A The " * 60])
    got = kneser_ney.score(made, made.where("doc_id < 500").select("doc_id")).orderBy("doc_id").collect()
    assert [r.kept for r in got[600:]] == [False, False]
    assert sum(r.kept for r in got[:600]) >= 580
    assert got[0].threshold <= max(r.perplexity for r in got[:500])


def test_rare_ngrams_count_like_common_ones(spark, monkeypatch):
    made = documents(spark, [prose(80, i, 60) for i in range(60)])
    score = lambda: [r.perplexity for r in kneser_ney.score(made, made.where("doc_id < 40").select("doc_id")).orderBy("doc_id").collect()]
    every = score()
    monkeypatch.setattr(kneser_ney, "COMMON", 20)
    assert np.allclose(score(), every, rtol=1e-9)


def test_model_probabilities_add_up_to_one(spark):
    texts = [prose(50, i, 40) for i in range(5)]
    names = kneser_ney._levels(kneser_ney.ORDER)
    rows = Counter()
    for grams in kneser_ney.text_grams(texts, ["en"] * 5):
        rows.update(zip(*(row.tolist() for k in range(kneser_ney.ORDER, 0, -1) for row in (grams[k, 1:], grams[k - 1, :-1]))))
    counts = spark.createDataFrame([("en", *ids, n) for ids, n in rows.items()], ["model", *names, "n"])
    weights = {r.gram: (r.likelier, r.left) for r in kneser_ney.estimate(counts).collect()}
    words = sorted({w for t in texts for w in t.split()})
    for context in (" ".join(texts[0].split()[:2]), f"{words[0]} {words[0]}", f"never {words[1]}", "never seen"):
        total = 0
        # The word never seen stands for all others; the last column is the end sign.
        for word, at in [*((w, -2) for w in words), ("new", -2), ("new", -1)]:
            grams = next(kneser_ney.text_grams([f"{context} {word}" if at == -2 else context], ["en"]))
            seen = [weights.get(int(grams[k, at]), (0, 0))[0] for k in range(1, kneser_ney.ORDER + 1)]
            total += np.exp(sum(seen) + sum(weights.get(int(grams[k, at - 1]), (0, 0))[1] for k in range(kneser_ney.ORDER)))
        assert np.isclose(total, 1, atol=1e-6)


def test_letters_of_all_scripts_differ():
    one, other = kneser_ney.text_grams(["中国 Привет", "亐囗 Срйгжф"], ["zh", "zh"])
    assert not set(one[1, 1:-1]) & set(other[1, 1:-1]) and one.shape[1] == 5


@pytest.mark.parametrize("block,partners,growth", [(512, 8, 8), (3, 1, 2)], ids=["usual", "many small blocks"])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block, partners, growth):
    for name, value in (("BLOCK", block), ("PARTNERS", partners), ("GROWTH", growth)):
        monkeypatch.setattr(jaccard_join, name, value)
    texts = []
    for i in range(12):
        words = prose(40 + 25 * i, i).split()
        for j in range(8):
            copy = list(words)
            for _ in range(j * (1 + i // 4)):
                copy[random.Random(i * 100 + j).randrange(len(copy))] = f"new{i}{j}"
            texts.append(" ".join(copy))
    texts += [None, "", "a b", "A  b", texts[3].upper()]
    made = documents(spark, texts)
    sets = [{tuple(w[i : i + min(4, len(w))]) for i in range(max(len(w) - 3, 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = jaccard_join.group_similar(made, words=4, similarity=0.85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_are_compared_in_turns(spark, monkeypatch):
    # Texts made up for the test: neighbours share most words, but few pairs are linked.
    words = prose(500, 3).split()
    made = documents(spark, [" ".join(words[8 * i : 8 * i + 60]) for i in range(50)])
    groups = lambda: {r.doc_id: r.component_id for r in jaccard_join.group_similar(made, words=2, similarity=0.8).collect()}
    turns, in_turns = [], jaccard_join._in_turns
    monkeypatch.setattr(jaccard_join, "_in_turns", lambda n, part: turns.append(n) or in_turns(n, part))
    monkeypatch.setattr(jaccard_join, "COPIES_PER_TURN", 1000)
    at_once = groups()
    monkeypatch.setattr(jaccard_join, "COPIES_PER_TURN", 3)
    turns.clear()
    assert groups() == at_once
    assert max(turns[1:]) > 1


def test_texts_with_a_common_phrase_are_not_compared(spark, monkeypatch):
    # Texts made up for the test: unlike each other but for one phrase; two are near copies.
    texts = [" ".join(f"w{i}x{j}" for j in range(26)) + " all rights reserved by the owner of this page " + " ".join(f"v{i}x{j}" for j in range(26)) for i in range(100)]
    made = documents(spark, [*texts, texts[7] + " more"])
    compared, linked = [], jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", lambda texts, shared, *rest: compared.append(shared.select("node").distinct().count()) or linked(texts, shared, *rest))
    groups = {r.doc_id: r.component_id for r in jaccard_join.group_similar(made, words=4, similarity=0.85).collect()}
    assert groups == {i: 7 if i == 100 else i for i in range(101)}
    assert compared == [2]


def test_rarest_signatures_are_shared_by_every_similar_pair():
    rng = np.random.default_rng(6)
    common = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    sets = []
    for n in [7, 12, 30, 100, 400] * 20:
        base, k = rng.integers(0, 1 << 63, n, dtype=np.uint64), int(n * 0.15 / 1.85)
        sets += [np.unique(np.concatenate((common[: n // 6], x))) for x in (base, np.concatenate((base[k:], rng.integers(0, 1 << 63, k, dtype=np.uint64))))]
    found = [jaccard_join.signatures_and_spare(s, 0.85) for s in sets]
    count = Counter(x for s, _ in found for x in s.tolist())
    rare = lambda s, spare, odd: sorted(s[s % 2 == odd].tolist(), key=lambda x: (-count[x], x))[spare:]
    kept = [{*rare(*f, 0), *rare(*f, 1)} for f in found]
    assert all(one & other for one, other in zip(kept[::2], kept[1::2]))


def test_signatures_are_shared_by_every_similar_pair():
    rng = np.random.default_rng(5)
    for n in [6, 7, 12, 30, 100, 400, 1500]:
        for _ in range(20):
            base = rng.integers(0, 1 << 63, n, dtype=np.uint64)
            # As many elements replaced as a similarity of 0.85 allows.
            k = int(n * 0.15 / 1.85)
            other = np.unique(np.concatenate((base[k:], rng.integers(0, 1 << 63, k, dtype=np.uint64))))
            if k:
                assert set(jaccard_join.signatures(np.unique(base), 0.85)) & set(jaccard_join.signatures(other, 0.85))


def test_passages_match_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("abcd") for _ in range(n))
    items = [("1", text(25)), ("2", text(14)), ("3", "a a a b"), ("4", None), ("5", "?!"), (None, text(12)), ("1", text(11))]
    automaton = decontaminate.ItemAutomaton([(i, decontaminate.normal_words(t)) for i, t in items])
    for _ in range(200):
        doc = text(60) + " " + (items[rng.randrange(2)][1])[rng.randrange(10) * 2 :] + " x " + text(9)
        words, hit, names = decontaminate.normal_words(doc), set(), set()
        for name, t in items:
            own = decontaminate.normal_words(t)
            size = min(10, len(own))
            for w in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) == w:
                        hit |= set(range(i, i + size))
                        names.add(name)
        spans, found = automaton.matches(words)
        assert ({i for a, b in spans for i in range(a, b)}, found) == (hit, names)


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    made = documents(spark, [f"{prose(30, 1)} {passage.upper()}, and {prose(9, 2)}", prose(20, 3), None, "", passage])
    got = {r.doc_id: r for r in decontaminate.clean(made, items).collect()}
    assert got[0].text == f"{prose(30, 1)} , and {prose(9, 2)}" and got[0].n_chars == len(got[0].text)
    assert sorted(got) == [0, 1, 2, 3] and got[1].text == prose(20, 3)


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 100_000
    pages = ["<p>a</p>", "<p>a</p>", None, "", big, "x\r\n\r\nWARC/1.0\r\ny" * 3, "\r\n\r\n"]
    made = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y", p, "extra") for i, p in enumerate(pages)], "page_id long, url string, html string, record string")
    warc.write_archives(made.union(made.where("page_id = 4")), f"{tmp_path}/warc")
    chunks = warc.read_chunks(spark, f"{tmp_path}/warc").toPandas()
    assert chunks["data"].map(len).max() <= warc.CHUNK_BYTES
    whole = {r: b"".join(part.sort_values("chunk")["data"]) for r, part in chunks.groupby("record")}
    for record, data in whole.items():
        page = int(record.split(":")[0])
        assert data == ((pages[page] or "").encode() if page not in (0, 2) else b"")
    got = warc.read_records(spark, f"{tmp_path}/warc").collect()
    assert len(got) == 8 and sorted(r.record_type for r in got).count("revisit") == 2
    for r in got:
        data = (pages[int(r.record.split(":")[0])] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.base32_digest(hashlib.sha1(data).digest()))


def test_chunks_do_not_depend_on_how_a_payload_arrives():
    payload = ("é€😀a" * 50 + warc.BETWEEN + "b").encode() * 3
    for size in (40, 64, 1000):
        whole = list(warc.payload_chunks([payload], size))
        assert b"".join(whole) == payload and max(map(len, whole)) <= size
        assert all(c.decode() and warc.BETWEEN.encode() not in c for c in whole)
        for step in (1, 7, 64):
            assert list(warc.payload_chunks((payload[i : i + step] for i in range(0, len(payload), step)), size)) == whole
    assert list(warc.payload_chunks([])) == list(warc.payload_chunks([b""])) == [b""]


def test_segments_of_a_long_payload_name_their_origin():
    data = b"x" * (2 * warc.CHUNK_BYTES + 5)
    records = list(warc._records("7:1", "http://h/", hashlib.sha1(data).hexdigest(), len(data), None, [data], "2024-01-01T00:00:00Z"))
    heads = [dict(line.split(": ", 1) for line in r.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:]) for r in records]
    assert len({h["WARC-Record-ID"] for h in heads}) == 3
    assert [h.get("WARC-Segment-Origin-ID") for h in heads] == [None, heads[0]["WARC-Record-ID"], heads[0]["WARC-Record-ID"]]
    assert [h["WARC-Segment-Number"] for h in heads] == ["1", "2", "3"]
    assert int(heads[-1]["WARC-Segment-Total-Length"]) == sum(int(h["Content-Length"]) for h in heads)
    single = next(warc._records("7:1", None, hashlib.sha1(b"").hexdigest(), 0, None, [b""], "2024-01-01T00:00:00Z"))
    assert b"Segment" not in single


def test_deeply_nested_pages_are_read_in_linear_time():
    deep = "".join(f"<div class='c{i % 9}'>word {i}" for i in range(50_000))
    began = time.monotonic()
    blocks = html_blocks.page_blocks(deep + "</div>" * 50_000 + "<p>end</p>")
    assert time.monotonic() - began < 20
    assert len(blocks) == 50_001 and blocks[-1] == (("p",), "end") and blocks[0][0] == ("div", "c0", "text")


def test_surrogates_are_consistent_and_distinct():
    text = "Mrs. Anna Miller (anna.m@corp.com, +1 (212) 555-0188, 10.1.2.3) wrote. Miller paid with 4539578763621486; Mr Jones did not. anna.m@corp.com"
    new, kinds = surrogates.replace_entities(text, b"key")
    assert kinds == ["person", "email", "phone", "ip", "person", "card", "person", "email"]
    assert not any(x in new for x in ("Miller", "Jones", "anna.m", "555-0188", "10.1.2.3", "4539578763621486"))
    assert surrogates.luhn(re.search(r"\d{16}", new).group()) == 0
    assert len(set(re.findall(r"\S+@example.org", new.replace("(", "").replace(",", "")))) == 1
    numbers = {surrogates.permute(f"{i:04}", b"key", "t") for i in range(10_000)}
    assert len(numbers) == 10_000


def test_later_mentions_of_a_person_follow_the_first():
    # Made-up names.
    text = "Mrs Anna Miller met Dr. John A. Brown. Anna left; ANNA MILLER and Brown wrote to JOHN. A miller saw Miller."
    new, kinds = surrogates.replace_entities(text, b"key")
    anna, miller, john = re.match(r"Mrs (\w+) (\w+) met Dr\. (\w+) ", new).groups()
    assert f" {anna} left; {anna.upper()} {miller.upper()} and " in new and f" to {john.upper()}. A miller saw {miller}." in new
    assert not re.search("Anna|ANNA|John|JOHN|Brown|Miller|MILLER", new)


def test_many_people_in_one_text_stay_distinct():
    # Made-up names and addresses.
    names = [f"{a}{b}{c}" for a in ("Ab", "Öst", "Mc") for b in "aeiou" for c in ("r", "ß", "ll", "-Li")]
    mails = [f"{c}@{d}.com" for c in "abcdefgh" for d in ("one", "two", "three", "four", "five")]
    text = " ; ".join([*(f"Mr {n}" for n in names), *(f"Mrs Eva {n}" for n in names), *(f"г-н {n}" for n in ("Петров", "Иванов", "Ёлкин")), *mails])
    new = surrogates.replace_entities(text, b"key")[0].split(" ; ")
    assert len(set(new)) == len(new) == 2 * len(names) + 3 + len(mails)
    assert not set(new) & set(text.split(" ; "))
    assert all(b.endswith(a.removeprefix("Mr")) for a, b in zip(new[: len(names)], new[len(names) :]))


def test_surrogates_leave_other_texts_alone(spark):
    texts = [None, "", "plain text, version 2.0 of 1999", "call 212-555-0188"]
    got = [(r.text, r.replaced) for r in surrogates.pseudonymize(documents(spark, texts), "secret").orderBy("doc_id").collect()]
    assert got[:3] == [(t, []) for t in texts[:3]] and got[3][1] == ["phone"]


def test_mix_reaches_targets(docs):
    rows = mixing.mix(docs, block_words=64).toPandas()
    assert len(rows) == docs.count()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    for _, part in rows.groupby("source_size"):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 1
    assert abs(rows["taken"].sum() - 1.5 * rows["size"].sum()) <= 4
    again = mixing.mix(docs.repartition(3), block_words=64).toPandas()
    assert Counter(zip(rows.doc_id.fillna(-1), rows.taken)) == Counter(zip(again.doc_id.fillna(-1), again.taken))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_labeller_keeps_held_out_main_text():
    rng = np.random.default_rng(1234)
    pages = [html_blocks.training_page(rng) for _ in range(100)]
    found = html_blocks.trained_labeller().label([html_blocks.block_vectors(b) for b, _ in pages])
    assert np.mean(np.concatenate([f == np.array(y) for f, (_, y) in zip(found, pages)])) > 0.98


def test_main_text_of_pages(spark):
    page = "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Big &amp; <i>small</i></h1><p>One\n two<br>three<p>Four &lt;</article><div class=\"comments\"><p>Nice!</p></div><footer>&copy; me</footer>"
    made = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, page)], "page_id long, html string")
    got = [r.main_text for r in html_blocks.extract(made).orderBy("page_id").collect()]
    assert got[0] == got[4] == "Big & small\nOne two three\nFour <"
    assert got[1:3] == ["", ""]


def test_surrogates_of_many_short_numbers_end():
    numbers = [f"+1 {i // 100:02d} {i % 100:02d}" for i in range(6000)]
    text, kinds = surrogates.replace_entities(" , ".join(numbers), b"key")
    new = text.split(" , ")
    assert len(kinds) == len(set(new)) == 6000 and not set(new) & set(numbers)


def test_word_pairs_follow_from_the_stored_columns(spark):
    grams = next(kneser_ney.text_grams(["one two three one two"], ["en"]))
    rows = list(zip(grams[1, :-1].tolist(), grams[1, 1:].tolist(), grams[0, 1:].tolist()))
    assert "gram2" not in kneser_ney._STORED
    got = kneser_ney._with_grams(spark.createDataFrame(rows, "context2 long, gram1 long, context1 long")).collect()
    assert sorted(r.gram2 for r in got) == sorted(grams[2, 1:].tolist())
