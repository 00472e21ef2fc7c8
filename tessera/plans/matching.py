"""Entity resolution between two product catalogues by TF-IDF cosine similarity.

Reads ``listings`` (two sources, ``a`` on the left and ``b`` on the right),
``listing_matches`` (known true pairs) and ``stopwords``. Records are
tokenized once; tf, idf (N / df over both sources, no logarithm) and weights
are long tables; candidates are the pairs sharing a token (see
:mod:`tessera.operators.matching`).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import matching, text
from tessera.operators.relational import top_k
from tessera.session import job_folder
from tessera.sources.catalog import LEFT_SOURCE, RIGHT_SOURCE, ingest_listings, ingest_matches, read_catalogue_csv
from tessera.sources.tables import Parsed, read_table

# Scores in hundredths down to which pairs are built, in turn, to find the best threshold.
LEAST_SCORES = (50, 20, 5)


def listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_listings(read_table(spark, data_dir, "listings"))


def ingest_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text record per product id, ready for tokenizing."""
    return listing_records(spark, data_dir)


def ingest_catalogue_csv(spark: SparkSession, texts: Mapping[str, str], out_dir: str | None = None) -> DataFrame:
    """One text record per product of several catalogues, each a CSV text at a path.

    For every catalogue its products and malformed lines are written to
    ``<out_dir>/<source>/lines`` and the counts of good and bad lines to ``<source>/counts``.
    """
    out_dir = out_dir or job_folder(spark, "catalogue_csv")
    products = []
    for source, path in texts.items():
        written = read_catalogue_csv(spark, path, source).write(f"{out_dir}/{source}/lines")
        written.counts().write.parquet(f"{out_dir}/{source}/counts")
        products.append(written.good)
    return ingest_listings(reduce(DataFrame.unionByName, products))


def listing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = listing_records(spark, data_dir)
    stop = read_table(spark, data_dir, "stopwords")
    return text.tokenize(recs, "text", stop).select("record_id", "source", "tokens")


def listing_matches(spark: SparkSession, data_dir: str) -> Parsed:
    return ingest_matches(read_table(spark, data_dir, "listing_matches"), listing_records(spark, data_dir))


def ingest_listing_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Known matches with both ids present in their catalogues; pairs with an
    unknown id are written to the quarantine beside them."""
    return listing_matches(spark, data_dir).write(out_dir or job_folder(spark, "listing_matches")).good


def gold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_matches").select("left_id", "right_id").distinct()


def listing_token_totals(spark, data_dir):
    toks = listing_tokens(spark, data_dir)
    return toks.groupBy("source").agg(
        F.sum(F.size("tokens")).cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_records")
    )


def longest_listing(spark, data_dir):
    """Per source, the record with the most tokens, smaller id on ties, as
    one aggregate (no window over a whole source)."""
    toks = listing_tokens(spark, data_dir).select("source", "record_id", F.size("tokens").cast("bigint").alias("n"))
    best = toks.groupBy("source").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("record_id").alias("record_id"))).alias("b"))
    return best.select("source", F.col("b.record_id").alias("record_id"), (-F.col("b.neg_n")).alias("n_tokens"))


def listing_term_frequency(spark, data_dir):
    return text.term_frequency(listing_tokens(spark, data_dir), ["record_id"])


def listing_idf(spark, data_dir):
    return text.document_frequency(listing_tokens(spark, data_dir), "record_id")


def lowest_idf_tokens(spark, data_dir):
    idf = listing_idf(spark, data_dir)
    return top_k(idf.select("token", "idf"), [F.col("idf").asc(), F.col("token").asc()], 11)


def idf_histogram(spark, data_dir):
    return text.equal_width_histogram(listing_idf(spark, data_dir), "idf", 50, spark)


def tfidf_weights(spark, data_dir):
    toks = listing_tokens(spark, data_dir)
    tf = text.term_frequency(toks, ["record_id", "source"])
    idf = text.document_frequency(toks, "record_id")
    return text.tfidf(tf, idf).select("record_id", "source", "token", "weight")


def er_inverted_index(spark, data_dir):
    return tfidf_weights(spark, data_dir).select("token", "record_id", "source", "weight")


def er_norms(spark, data_dir):
    return matching.norms(tfidf_weights(spark, data_dir), "record_id")


def saved_weights(spark, data_dir) -> DataFrame:
    """The weight table saved once to the checkpoint folder: the left and
    right postings, the norms and the hot-token counts all read it instead
    of tokenizing and weighting the catalogues again."""
    return tfidf_weights(spark, data_dir).checkpoint(eager=True)


def _sides(weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = weights.where(F.col("source") == LEFT_SOURCE).select("token", F.col("record_id").alias("left_id"), "weight")
    right = weights.where(F.col("source") == RIGHT_SOURCE).select("token", F.col("record_id").alias("right_id"), "weight")
    return left, right


def er_similarity_join(spark, data_dir, out_dir: str | None = None):
    """Score every cross-catalogue pair sharing a token, write the scored
    pairs and return them as written."""
    out_dir = out_dir or job_folder(spark, "scored_pairs")
    left, right = _sides(saved_weights(spark, data_dir))
    matching.similarity_join(left, right).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def er_shared_tokens(spark, data_dir):
    left, right = _sides(saved_weights(spark, data_dir))
    return matching.shared_tokens(left, right)


def er_score_pairs(spark, data_dir):
    """Dot product and cosine of each known pair, scored directly."""
    left, right = _sides(saved_weights(spark, data_dir))
    return matching.score_pairs(gold_pairs(spark, data_dir), left, right)


def er_gold_scores(spark, data_dir):
    """Cosine of each known pair; 0 where the records share no token."""
    return er_score_pairs(spark, data_dir).select("left_id", "right_id", "score")


def er_score_histogram(spark, data_dir):
    return matching.pair_histogram(*_sides(saved_weights(spark, data_dir)))


def er_gold_separation(spark, data_dir):
    recs = listing_records(spark, data_dir)
    n_left = recs.where(F.col("source") == LEFT_SOURCE).agg(F.count(F.lit(1)).alias("n"))
    n_right = recs.where(F.col("source") == RIGHT_SOURCE).agg(F.count(F.lit(1)).alias("n"))
    left, right = _sides(saved_weights(spark, data_dir))
    gold = matching.score_pairs(gold_pairs(spark, data_dir), left, right)
    return matching.gold_separation(gold, matching.score_total(left, right), n_left, n_right)


def listing_match_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and weight both catalogues, score every pair sharing a token and
    sweep thresholds 0.00..0.99 against the gold pairs. Scored pairs are only counted."""
    left, right = _sides(saved_weights(spark, data_dir))
    gold = matching.score_pairs(gold_pairs(spark, data_dir), left, right)
    return matching.threshold_curve(matching.pair_histogram(left, right), gold, spark)


def _judged_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Matches, false matches and missed matches at the threshold with the best F-measure,
    and that threshold in hundredths.

    High scores are looked at first. Lower thresholds only add pairs, so once there are too many for
    the known ones among them to make up for, the best threshold is known and the rest isn't scored."""
    left, right = _sides(saved_weights(spark, data_dir))
    binned = lambda scored: scored.select("left_id", "right_id", "score", matching.score_bin(F.col("score")).alias("bin")).checkpoint(eager=True)
    gold = binned(matching.score_pairs(gold_pairs(spark, data_dir), left, right))
    counts = lambda bins: {r["bin"]: r["n"] for r in bins.collect()}
    known_bins, all_pairs = counts(matching.score_histogram(gold)), matching.most_met(left, right)
    for least in LEAST_SCORES:
        scored = binned(matching.likely_pairs(left, right, least))
        found = counts(matching.score_histogram(scored))
        # Too few pairs are counted below ``least``, which flatters the thresholds there.
        threshold = matching.best_threshold({0: max(0, all_pairs - sum(found.values()))} | found, known_bins)
        if threshold >= least:
            scored = scored.where(F.col("bin") >= threshold)
            break
    else:
        threshold = matching.best_threshold(counts(matching.pair_histogram(left, right)), known_bins)
        scored = binned(matching.similarity_join(left, right, least=threshold))

    known = gold.select("left_id", "right_id", F.lit(True).alias("gold"))
    false = scored.join(known, ["left_id", "right_id"], "left_anti")
    outcome = F.when(F.col("bin") >= threshold, "match").otherwise("missed")
    return false.withColumn("outcome", F.lit("false match")).unionByName(gold.withColumn("outcome", outcome)), threshold


def listing_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, false matches and missed matches at the threshold with the best F-measure,
    with the texts of both records."""
    pairs, threshold = _judged_pairs(spark, data_dir)
    records = listing_records(spark, data_dir)
    texts = lambda side: records.select(F.col("record_id").alias(f"{side}_id"), F.col("text").alias(f"{side}_text"))
    joined = pairs.join(texts("left"), "left_id", "left").join(texts("right"), "right_id", "left")
    return joined.select("left_id", "right_id", "score", F.lit(threshold / 100).alias("threshold"), "outcome", "left_text", "right_text")


def catalogue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One list of products from both catalogues, each with the offers that belong to it.

    Every record of the right catalogue joins the left record it matches best, the one with
    the smaller id on ties; right records without a match are products of their own."""
    fields = ["source", "title", "description", "manufacturer", "price"]
    records = read_table(spark, data_dir, "listings").dropDuplicates(["record_id"]).select(F.col("record_id").alias("product_id"), *fields)
    left, right = records.where(F.col("source") == LEFT_SOURCE), records.where(F.col("source") == RIGHT_SOURCE)
    pairs, _ = _judged_pairs(spark, data_dir)
    linked = pairs.where(F.col("outcome") != "missed").join(left.select(F.col("product_id").alias("left_id")), "left_id", "left_semi")
    best = F.min(F.struct((-F.round("score", 9)).alias("order"), "left_id"))["left_id"]
    joined = linked.groupBy("right_id").agg(best.alias("product_id")).join(right.select(F.col("product_id").alias("right_id")), "right_id", "left_semi").checkpoint(eager=True)
    offers = joined.groupBy("product_id").agg(F.sort_array(F.collect_list("right_id")).alias("offers"))
    alone = right.join(joined.select(F.col("right_id").alias("product_id")), "product_id", "left_anti")
    products = left.unionByName(alone).join(offers, "product_id", "left")
    return products.select("product_id", *fields, F.coalesce("offers", F.array().cast("array<string>")).alias("offers"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

LISTING_WEIGHTS_SQL = """
WITH recs AS (
  SELECT record_id, any_value(source) AS source,
         any_value(coalesce(title, '') || ' ' || coalesce(description, '') || ' ' || coalesce(manufacturer, '')) AS text
  FROM listings GROUP BY record_id
), pos AS (
  SELECT record_id, source,
         lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS token,
         unnest(generate_series(1, len(regexp_extract_all(text, '[A-Za-z0-9_]+')))) AS pos
  FROM recs
), kept AS (
  SELECT * FROM pos WHERE token NOT IN (SELECT word FROM stopwords)
), toks AS (
  SELECT r.record_id, r.source,
         coalesce(list(k.token ORDER BY k.pos) FILTER (WHERE k.token IS NOT NULL), []::VARCHAR[]) AS tokens
  FROM recs r LEFT JOIN kept k USING (record_id) GROUP BY r.record_id, r.source
), tf AS (
  SELECT record_id, any_value(source) AS source, token, count(*)::DOUBLE / any_value(nt) AS tf
  FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS nt FROM kept) GROUP BY record_id, token
), idf AS (
  SELECT token, count(DISTINCT record_id)::BIGINT AS df,
         (SELECT count(*) FROM recs)::DOUBLE / count(DISTINCT record_id) AS idf
  FROM kept GROUP BY token
), w AS (
  SELECT tf.record_id, tf.source, tf.token, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (token)
), nrm AS (
  SELECT record_id, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY 1
), sim AS (
  SELECT l.record_id AS left_id, r.record_id AS right_id, sum(l.weight * r.weight) / (nl.norm * nr.norm) AS score
  FROM w l JOIN w r ON l.token = r.token AND l.source = 'a' AND r.source = 'b'
  JOIN nrm nl ON nl.record_id = l.record_id JOIN nrm nr ON nr.record_id = r.record_id
  GROUP BY l.record_id, r.record_id, nl.norm, nr.norm
), gold AS (
  SELECT DISTINCT left_id, right_id FROM listing_matches
)
"""

INGEST_LISTINGS_SQL = LISTING_WEIGHTS_SQL + "SELECT record_id, source, text FROM recs"
INGEST_LISTING_MATCHES_SQL = LISTING_WEIGHTS_SQL + """
SELECT g.left_id, g.right_id FROM gold g
WHERE g.left_id IN (SELECT record_id FROM recs WHERE source = 'a')
  AND g.right_id IN (SELECT record_id FROM recs WHERE source = 'b')"""
LISTING_TOKENS_SQL = LISTING_WEIGHTS_SQL + "SELECT record_id, source, tokens FROM toks"
LISTING_TOKEN_TOTALS_SQL = LISTING_WEIGHTS_SQL + """
SELECT source, sum(len(tokens))::BIGINT AS n_tokens, count(*)::BIGINT AS n_records FROM toks GROUP BY 1"""
LONGEST_LISTING_SQL = LISTING_WEIGHTS_SQL + """
SELECT source, arg_min(record_id, (-len(tokens), record_id)) AS record_id, max(len(tokens))::BIGINT AS n_tokens
FROM toks GROUP BY 1"""
LISTING_TERM_FREQUENCY_SQL = LISTING_WEIGHTS_SQL + "SELECT record_id, token, tf FROM tf"
LISTING_IDF_SQL = LISTING_WEIGHTS_SQL + "SELECT token, df, idf FROM idf"
LOWEST_IDF_TOKENS_SQL = LISTING_WEIGHTS_SQL + """
SELECT token, idf, row_number() OVER (ORDER BY idf, token)::INTEGER AS rank FROM idf ORDER BY idf, token LIMIT 11"""
IDF_HISTOGRAM_SQL = LISTING_WEIGHTS_SQL + """
, b AS (SELECT min(idf) AS lo, max(idf) AS hi, (max(idf) - min(idf)) / 50 AS w FROM idf)
, bins AS (SELECT range::INTEGER AS bin FROM range(1, 51))
SELECT bin, lo + (bin - 1) * w AS lower,
       (SELECT count(*) FROM idf, b b2 WHERE
          CASE WHEN b2.w = 0 THEN bins.bin = 1
               WHEN bins.bin = 50 THEN idf.idf >= b2.lo + 49 * b2.w
               ELSE idf.idf >= b2.lo + (bins.bin - 1) * b2.w AND idf.idf < b2.lo + bins.bin * b2.w END)::BIGINT AS n
FROM bins, b"""
TFIDF_WEIGHTS_SQL = LISTING_WEIGHTS_SQL + "SELECT record_id, source, token, weight FROM w"
ER_INVERTED_INDEX_SQL = LISTING_WEIGHTS_SQL + "SELECT token, record_id, source, weight FROM w"
ER_NORMS_SQL = LISTING_WEIGHTS_SQL + "SELECT record_id, norm FROM nrm"
ER_SIMILARITY_JOIN_SQL = LISTING_WEIGHTS_SQL + "SELECT left_id, right_id, score FROM sim"
ER_SHARED_TOKENS_SQL = LISTING_WEIGHTS_SQL + """
SELECT l.record_id AS left_id, r.record_id AS right_id, list_sort(list(DISTINCT l.token)) AS tokens,
       count(DISTINCT l.token)::INTEGER AS n_shared
FROM w l JOIN w r ON l.token = r.token AND l.source = 'a' AND r.source = 'b' GROUP BY 1, 2"""
ER_GOLD_SCORES_SQL = LISTING_WEIGHTS_SQL + """
SELECT g.left_id, g.right_id, coalesce(s.score, 0.0) AS score FROM gold g LEFT JOIN sim s USING (left_id, right_id)"""
ER_SCORE_PAIRS_SQL = LISTING_WEIGHTS_SQL + """
SELECT g.left_id, g.right_id, coalesce(d.dot, 0.0) AS dot, coalesce(s.score, 0.0) AS score
FROM gold g
LEFT JOIN (SELECT l.record_id AS left_id, r.record_id AS right_id, sum(l.weight * r.weight) AS dot
           FROM w l JOIN w r ON l.token = r.token AND l.source = 'a' AND r.source = 'b' GROUP BY 1, 2) d
  USING (left_id, right_id)
LEFT JOIN sim s USING (left_id, right_id)"""
ER_SCORE_HISTOGRAM_SQL = LISTING_WEIGHTS_SQL + """
SELECT (round(score * 1000000000)::BIGINT // 10000000)::INTEGER AS bin, count(*)::BIGINT AS n FROM sim GROUP BY 1"""
ER_GOLD_SEPARATION_SQL = LISTING_WEIGHTS_SQL + """
, gs AS (SELECT coalesce(s.score, 0.0) AS score FROM gold g LEFT JOIN sim s USING (left_id, right_id))
, sizes AS (SELECT (SELECT count(*) FROM recs WHERE source = 'a') * (SELECT count(*) FROM recs WHERE source = 'b') AS total)
SELECT true AS is_match, (SELECT count(*) FROM gs)::BIGINT AS n, (SELECT avg(score) FROM gs) AS mean_score
UNION ALL
SELECT false, (total - (SELECT count(*) FROM gs))::BIGINT,
       ((SELECT coalesce(sum(score), 0) FROM sim) - (SELECT coalesce(sum(score), 0) FROM gs))
         / nullif(total - (SELECT count(*) FROM gs), 0)
FROM sizes"""
LISTING_MATCH_CURVE_SQL = LISTING_WEIGHTS_SQL + """
, cb AS (SELECT (round(score * 1000000000)::BIGINT // 10000000)::INTEGER AS bin FROM sim)
, gb AS (SELECT (round(coalesce(s.score, 0.0) * 1000000000)::BIGINT // 10000000)::INTEGER AS bin
         FROM gold g LEFT JOIN sim s USING (left_id, right_id))
, counts AS (
  SELECT range::INTEGER AS k,
         (SELECT count(*) FROM gb WHERE bin >= range) AS tp,
         (SELECT count(*) FROM cb WHERE bin >= range) - (SELECT count(*) FROM gb WHERE bin >= range) AS fp,
         (SELECT count(*) FROM gb WHERE bin < range) AS fn
  FROM range(0, 100))
, pr AS (
  SELECT k::DOUBLE / 100 AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
         CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM counts)
SELECT *, CASE WHEN precision + recall = 0 OR precision IS NULL OR recall IS NULL THEN NULL
               ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr"""
