import pytest
from pyspark.sql import functions as F

from tessera.functions.text import clean_line, line_words, word_tokens
from tessera.operators import text
from tessera.plans import matching, words
from tests.oracle import assert_same

WORD_CASES = [
    ("normalize_lines", words.NORMALIZE_LINES_SQL),
    ("text_words", words.TEXT_WORDS_SQL),
    ("word_counts", words.WORD_COUNTS_SQL),
    ("vocabulary_stats", words.VOCABULARY_STATS_SQL),
    ("word_count_report", words.WORD_COUNT_REPORT_SQL),
    ("book_line_numbers", words.BOOK_LINE_NUMBERS_SQL),
]

LISTING_CASES = [
    ("ingest_listings_job", matching.INGEST_LISTINGS_SQL),
    ("listing_tokens", matching.LISTING_TOKENS_SQL),
    ("listing_token_totals", matching.LISTING_TOKEN_TOTALS_SQL),
    ("longest_listing", matching.LONGEST_LISTING_SQL),
    ("listing_term_frequency", matching.LISTING_TERM_FREQUENCY_SQL),
    ("listing_idf", matching.LISTING_IDF_SQL),
    ("lowest_idf_tokens", matching.LOWEST_IDF_TOKENS_SQL),
    ("idf_histogram", matching.IDF_HISTOGRAM_SQL),
    ("tfidf_weights", matching.TFIDF_WEIGHTS_SQL),
    ("er_inverted_index", matching.ER_INVERTED_INDEX_SQL),
    ("er_norms", matching.ER_NORMS_SQL),
    ("er_similarity_join", matching.ER_SIMILARITY_JOIN_SQL),
    ("er_shared_tokens", matching.ER_SHARED_TOKENS_SQL),
    ("er_score_pairs", matching.ER_SCORE_PAIRS_SQL),
    ("er_gold_scores", matching.ER_GOLD_SCORES_SQL),
    ("er_score_histogram", matching.ER_SCORE_HISTOGRAM_SQL),
    ("er_gold_separation", matching.ER_GOLD_SEPARATION_SQL),
    ("listing_match_curve", matching.LISTING_MATCH_CURVE_SQL),
]


@pytest.mark.parametrize("name,sql", WORD_CASES, ids=[c[0] for c in WORD_CASES])
def test_words_match_sql(spark, sf_medium, odd_dir, name, sql):
    assert_same(getattr(words, name)(spark, sf_medium), sql, sf_medium)
    assert_same(getattr(words, name)(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name,sql", LISTING_CASES, ids=[c[0] for c in LISTING_CASES])
def test_listings_match_sql(spark, sf_medium, odd_dir, name, sql):
    assert_same(getattr(matching, name)(spark, sf_medium), sql, sf_medium)
    assert_same(getattr(matching, name)(spark, odd_dir), sql, odd_dir)


def test_clean_line_literals(spark):
    df = spark.createDataFrame([(" The Elephant's 4 cats. ",), ("to be !",), ("a\tb  Café",)], "s string")
    got = [r.c for r in df.select(clean_line(F.col("s")).alias("c")).collect()]
    assert got == ["the elephants 4 cats", "to be ", "a\tb  caf"]


def test_word_count_literals(spark):
    df = spark.createDataFrame([("cat elephant rat rat cat",)], "line string")
    counts = {r.word: r.n for r in text.word_counts(df).collect()}
    assert counts == {"cat": 2, "elephant": 1, "rat": 2}
    stats = text.vocabulary_stats(text.word_counts(df)).first()
    assert (stats.unique_words, stats.total_words) == (3, 5)
    assert stats.mean_per_word == pytest.approx(5 / 3)


def test_tokenizer_literals(spark):
    df = spark.createDataFrame([("!!!!123A/456_B/789C.123A",), (" ",), ("Being at the_?",)], "t string")
    got = [r.t for r in df.select(word_tokens(F.col("t")).alias("t")).collect()]
    assert got == [["123a", "456_b", "789c", "123a"], [], ["being", "at", "the_"]]
    stop = spark.createDataFrame([("being",), ("at",), ("the",)], "word string")
    kept = text.tokenize(df, "t", stop).collect()
    assert kept[2].tokens == ["the_"]


def test_term_frequency_literal(spark):
    df = spark.createDataFrame([("r1", "one_ one_ two!")], "id string, t string")
    toks = text.tokenize(df, "t")
    tf = {r.token: r.tf for r in text.term_frequency(toks, ["id"]).collect()}
    assert tf == pytest.approx({"one_": 2 / 3, "two": 1 / 3})


def test_line_numbers_dense_after_shuffle(spark, sf_small):
    from tessera.operators.relational import ordered_prefix

    lines = spark.read.parquet(f"{sf_small}/book_lines.parquet").repartition(5)
    out = ordered_prefix(lines, ["line_id"], index_col="idx", partitions=3).orderBy("line_id").collect()
    assert [r.idx for r in out] == list(range(len(out)))


def test_gold_pairs_match_sql(spark, sf_medium, odd_dir):
    for d in (sf_medium, odd_dir):
        assert_same(matching.ingest_listing_matches(spark, d), matching.INGEST_LISTING_MATCHES_SQL, d)


def test_large_stop_list_path_equals_inline(spark, sf_small, monkeypatch):
    recs = matching.listing_records(spark, sf_small)
    stop = spark.read.parquet(f"{sf_small}/stopwords.parquet")
    inline = {r.record_id: r.tokens for r in text.tokenize(recs, "text", stop).collect()}
    monkeypatch.setattr(text, "MAX_INLINE_STOPWORDS", 3)
    joined = {r.record_id: r.tokens for r in text.tokenize(recs, "text", stop).collect()}
    assert joined == inline


def test_unknown_match_ids_are_quarantined(spark, sf_small):
    import tempfile

    # Made-up ids that exist in neither catalogue.
    recs = matching.listing_records(spark, sf_small)
    extra = spark.createDataFrame([("L-missing", "R-missing")], "left_id string, right_id string")
    pairs = spark.read.parquet(f"{sf_small}/listing_matches.parquet").unionByName(extra)
    from tessera.sources.catalog import ingest_matches

    out = tempfile.mkdtemp(prefix="tessera-matches-")
    written = ingest_matches(pairs, recs).write(f"{out}/pairs")
    assert [tuple(r) for r in written.bad.collect()] == [("L-missing", "R-missing")]
    assert written.good.count() == spark.read.parquet(f"{sf_small}/listing_matches.parquet").distinct().count()


def test_only_ascii_space_is_stripped_at_the_very_end(spark):
    from pyspark.sql import functions as F

    from tessera.functions.text import clean_line

    got = spark.createDataFrame([("\t ab \u0085",), ("ab \n",)], "line string").select(clean_line(F.col("line"))).collect()
    assert [r[0] for r in got] == ["ab ", "ab"]


def test_word_counts_are_written(spark, sf_small, tmp_path):
    out = words.word_counts(spark, sf_small, str(tmp_path / "counts"))
    assert out.count() == spark.read.parquet(str(tmp_path / "counts")).count() > 0


def test_catalogues_from_csv_text(spark, tmp_path):
    # Made-up products; two lines have too few or too many fields.
    text = [
        '"id","name","description","manufacturer","price"',
        '"1","a, ""b"" \\"," two  ","",',
        '"2",,"x","Y","3"',
        '"2",,"x","Y","3"',
        '"3","too few"',
        '"4","a","b","c","d","e"',
    ]
    (tmp_path / "b.csv").write_text("\n".join(text) + "\n")
    got = matching.ingest_catalogue_csv(spark, {"b": str(tmp_path / "b.csv")}, str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [("1", "b", 'a, "b" \\  two   '), ("2", "b", " x Y")]
    bad = spark.read.parquet(str(tmp_path / "out" / "b" / "lines")).where("not ok")
    assert sorted(r.line for r in bad.collect()) == text[4:]
    counts = {r.status: r.n for r in spark.read.parquet(str(tmp_path / "out" / "b" / "counts")).collect()}
    assert counts == {"good": 3, "bad": 2}


def test_match_pairs_equal_a_choice_from_all_scores(spark, sf_medium, odd_dir):
    for folder in (sf_medium, odd_dir):
        scores = matching.er_similarity_join(spark, folder).toPandas()
        gold = set(map(tuple, matching.gold_pairs(spark, folder).collect()))
        score = {(a, b): s for a, b, s in scores.itertuples(index=False)}
        hundredths = {p: int(round(s, 9) * 1e9 + 0.5) // 10_000_000 for p, s in score.items()} | {p: 0 for p in gold if p not in score}
        curve = {r.threshold: 2 * r.tp / max(2 * r.tp + r.fp + r.fn, 1) for r in matching.listing_match_curve(spark, folder).collect()}
        best = max(curve, key=lambda t: (curve[t], t))
        predicted = {p for p, k in hundredths.items() if k >= round(100 * best)}
        got = matching.listing_match_pairs(spark, folder).toPandas()
        assert set(got["threshold"]) == {best}
        for outcome, want in (("match", gold & predicted), ("false match", predicted - gold), ("missed", gold - predicted)):
            part = got[got["outcome"] == outcome]
            assert set(zip(part["left_id"], part["right_id"])) == want and len(part) == len(want)
        assert all(abs(score.get((r.left_id, r.right_id), 0) - r.score) < 1e-9 for r in got.itertuples())
        assert got["left_text"].notna().all()


def test_merged_catalogue_holds_every_record_once(spark, sf_medium, odd_dir):
    for folder in (sf_medium, odd_dir):
        pairs = matching.listing_match_pairs(spark, folder).where("outcome <> 'missed'").collect()
        best = {}
        for r in sorted(pairs, key=lambda r: (-round(r.score, 9), r.left_id)):
            best.setdefault(r.right_id, r.left_id)
        listings = {r.record_id: r for r in spark.read.parquet(f"{folder}/listings.parquet").collect()}
        got = {r.product_id: r for r in matching.catalogue_merge(spark, folder).collect()}
        assert best and set(got) == set(listings) - set(best)
        for product, row in got.items():
            assert row.offers == sorted(r for r, left in best.items() if left == product)
            assert all(row[c] == listings[product][c] for c in ("source", "title", "description", "manufacturer", "price"))
