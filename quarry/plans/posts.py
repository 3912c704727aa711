"""Text jobs over newsgroup posts: tokens, TF-IDF, a topic classifier, word
embeddings, an inverted index, line counts, sampling and near-duplicates.

Posts are files ``corpus/<train|test>/<topic>/<n>``; the split and topic come
from the path.  Everything fitted (rare-token list, document frequencies, the
classifier, the embeddings) is fitted on training posts only and applied to all.

Tokens: word pieces (runs of ASCII letters, digits, underscore), lower-cased;
pieces with a digit, the 28 stop words, one-letter pieces and tokens that occur
fewer than twice in training are dropped; order and repeats are kept.

Scale notes: term buckets come from ``HashingTF``, post by post and without a shuffle; the
document-frequency table has at most ``num_features`` rows, so broadcasting it
is bounded by construction; rare-token removal joins only the distinct
(post, token) pairs against the rare list, then filters each post's token
array in place.
"""

from __future__ import annotations

import logging
import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    corpus_tokens,
    filter_tokens,
    label_from_path,
    split_words,
    text_lines,
    whitespace_words,
)
from quarry.operators.similarity import all_pairs_cosine, simhash_pairs, unit_rows
from quarry.session import fresh_path, job_path
from quarry.sources.files import scan_named_files
from quarry.sources.sinks import write_files, write_table, write_text
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

SMOOTHING = 0.1
#: Buckets that terms are hashed into.
DEFAULT_NUM_FEATURES = 1 << 18


# ------------------------------------------------------------------ inputs --

def with_labels(posts: DataFrame) -> DataFrame:
    """``(path, text, split, topic)``: split is the path's part after ``corpus``, topic the parent folder."""
    parts = F.split(F.col("path"), "/", -1)
    at = F.array_position(parts, "corpus").cast("int")
    split = F.when(at > 0, F.get(parts, at))
    return posts.select("path", "text", split.alias("split"), label_from_path("path").alias("topic"))


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, text, split, topic)`` for every post file."""
    return with_labels(read_table(spark, data_dir, "posts"))


def scan_whole_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, split, topic, text)`` of posts kept as one file each, exact names and whole texts included.

    The posts are first written as such a folder, a new one for each run, and then read from it alone.
    """
    folder = fresh_path(spark, "posts", "files")
    posts = read_table(spark, data_dir, "post_files")
    written = write_files(posts, folder)
    log.info("wrote %d post files to %s", written, folder)
    found = scan_named_files(spark, folder) if written else posts.limit(0)
    return with_labels(found).select("path", "split", "topic", "text")


def post_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, split, topic)`` of every post."""
    return labelled_posts(spark, data_dir).select("path", "split", "topic")


def training_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of the training split."""
    return labelled_posts(spark, data_dir).where(F.col("split") == "train")


# ------------------------------------------------------------------ tokens --

def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each digit-free lower-cased word piece (not document counts)."""
    return (
        docs.select(F.explode(corpus_tokens(F.col(text_col))).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"))
    )


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token, n)``: word-piece occurrences over the training posts."""
    return token_counts(training_posts(spark, data_dir))


def rare_tokens(counts: DataFrame, min_count: int = 2) -> DataFrame:
    """``(token)``: tokens counted fewer than ``min_count`` times."""
    return counts.where(F.col("n") < min_count).select("token")


def rare_training_tokens(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """``(token)``: training tokens occurring fewer than ``min_count`` times."""
    return rare_tokens(corpus_token_counts(spark, data_dir), min_count)


def tokenize(
    docs: DataFrame, rare: DataFrame, key: str = "path", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``(key, *keep, tokens)`` for every document, rare tokens removed, order and
    repeats kept; documents left without tokens keep an empty array.

    Only the distinct (document, token) pairs meet the rare list (a semi-join
    on token); each document's few rare tokens then come back by key and are
    filtered out of its array in place.
    """
    base = docs.select(key, *keep, filter_tokens(split_words(F.col(text_col))).alias("tokens"))
    hits = (
        base.select(key, F.explode(F.array_distinct("tokens")).alias("token"))
        .join(rare, "token", "left_semi")
        .groupBy(key)
        .agg(F.collect_set("token").alias("rare"))
    )
    # Membership is tested against the smaller of the post's rare list and its
    # kept list (array_except is hash-based), so a junk post whose tokens are
    # nearly all rare does not cost tokens x rare comparisons.
    listed = F.coalesce(F.col("rare"), F.array().cast("array<string>"))
    kept = F.array_except(F.array_distinct("tokens"), listed)
    filtered = F.when(F.size(listed) == 0, F.col("tokens")).when(
        F.size(listed) <= F.size(kept), F.filter("tokens", lambda t: ~F.array_contains(listed, t))
    ).otherwise(F.filter("tokens", lambda t: F.array_contains(kept, t)))
    return base.join(hits, key, "left").select(key, *keep, filtered.alias("tokens"))


def tokenized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, split, topic, tokens)`` for every post."""
    posts = labelled_posts(spark, data_dir)
    rare = rare_tokens(token_counts(posts.where(F.col("split") == "train")))
    return tokenize(posts, rare, keep=("split", "topic"))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, tokens)``: every post's filtered tokens, order and repeats kept."""
    return tokenized_posts(spark, data_dir).select("path", "tokens")


# ------------------------------------------------------------ term weights --

def term_frequencies(
    tokens: DataFrame, key: str = "path", num_features: int = DEFAULT_NUM_FEATURES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``(key, *keep, bucket, tf)``: token counts per hashed bucket of every row; collisions add up."""
    hashed = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=num_features).transform(tokens.select(key, *keep, "tokens"))
    vector = F.unwrap_udt("hashed")
    counts = F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("tf"))
    return hashed.select(key, *keep, F.inline(counts).alias("bucket", "tf"))


def idf_table(train_tf: DataFrame, n_train_docs) -> DataFrame:
    """``(bucket, idf)`` with idf = ln((m + 1) / (df + 1)) for buckets seen in training.

    ``n_train_docs`` (m) counts training documents with no tokens too.  At most
    one row per bucket, so the table is bounded by the number of features.
    """
    df = train_tf.groupBy("bucket").agg(F.count("*").alias("df"))
    m = F.lit(n_train_docs) if isinstance(n_train_docs, int) else n_train_docs
    return df.select("bucket", F.log((m + 1) / (F.col("df") + 1)).alias("idf"))


def tf_idf(tf: DataFrame, idf: DataFrame, n_train_docs) -> DataFrame:
    """Weights ``tf x idf``; a bucket unseen in training has idf ln(m + 1)."""
    m = F.lit(n_train_docs) if isinstance(n_train_docs, int) else n_train_docs
    return tf.join(F.broadcast(idf), "bucket", "left").withColumn(
        "weight", F.col("tf") * F.coalesce(F.col("idf"), F.log(m + 1))
    )


def training_post_count(spark: SparkSession, data_dir: str):
    """Scalar column: the number of training posts, read from the paths alone."""
    return training_posts(spark, data_dir).select("path").agg(F.count("*")).scalar()


def post_weights(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(path, split, bucket, tf, weight)`` for every post's buckets."""
    toks = tokenized_posts(spark, data_dir)
    tf = term_frequencies(toks, "path", num_features, keep=("split",))
    m = training_post_count(spark, data_dir)
    idf = idf_table(tf.where(F.col("split") == "train"), m)
    return tf_idf(tf, idf, m).select("path", "split", "bucket", "tf", "weight")


def post_term_frequencies(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(path, bucket, tf)``: hashed term counts of every post."""
    toks = tokenized_posts(spark, data_dir).select("path", "tokens")
    return term_frequencies(toks, "path", num_features)


def post_tf_idf(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(path, bucket, weight)``: TF-IDF weights, document frequencies from training posts."""
    return post_weights(spark, data_dir, num_features).select("path", "bucket", "weight")


def term_weights(spark: SparkSession, data_dir: str, words, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """TF-IDF weights of ``words`` treated as one document, under the idf fitted
    on the training posts."""
    given = term_frequencies(spark.createDataFrame([(w, [w]) for w in set(words)], "word string, tokens array<string>"), "word", num_features)
    counts = term_frequencies(spark.createDataFrame([("all", list(words))], "doc string, tokens array<string>"), "doc", num_features)
    toks = tokenized_posts(spark, data_dir).where(F.col("split") == "train")
    # One row per word: only the buckets of the given words are counted in the corpus.
    tf = term_frequencies(toks, "path", num_features).join(F.broadcast(counts.select("bucket")), "bucket", "left_semi")
    m = training_post_count(spark, data_dir)
    weighted = tf_idf(counts, idf_table(tf, m), m)
    return given.join(weighted, "bucket").select("word", "bucket", "weight")


def term_weights_for_words(spark: SparkSession, data_dir: str, words=("you", "do", "we")) -> DataFrame:
    """TF-IDF weights of the given words as one document (default: you, do, we)."""
    return term_weights(spark, data_dir, list(words))


# -------------------------------------------------------------- classifier --

def index_labels(df: DataFrame, col: str = "topic") -> DataFrame:
    """``(topic, label_index)``: distinct labels numbered from 0 in code-point order.

    One row per label; the window runs over that small table only.
    """
    labels = df.select(col).distinct()
    return labels.select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias("label_index"))


def topic_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(topic, label_index)``: training topics numbered from 0 in code-point order."""
    return index_labels(training_posts(spark, data_dir).select("topic"))


def classify(posts: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, smoothing: float = SMOOTHING) -> DataFrame:
    """``(path, label, prediction)`` for every test post of ``(path, split, topic,
    tokens)`` rows, from multinomial Naive Bayes on TF-IDF vectors of the
    training posts.  Raises when a test topic never occurs in training."""
    train = posts.where(F.col("split") == "train")
    test = posts.where(F.col("split") == "test")
    unseen = test.select("topic").distinct().join(train.select("topic").distinct(), "topic", "left_anti")
    missing = [r.topic for r in unseen.limit(5).collect()]
    if missing:
        raise ValueError(f"test topics absent from training: {missing}")
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="topic", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="error"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    to_topic = IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=labels)
    return to_topic.transform(scored).select("path", F.col("topic").alias("label"), F.col("predicted_topic").alias("prediction"))


def classify_post_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the topic of every test post and write the predictions table.

    The tokenised posts are kept in memory (spilling to disk) while the
    indexer, IDF and Naive Bayes passes read them.
    """
    path = f"{out_dir or job_path(spark, data_dir, 'posts')}/predictions"
    posts = tokenized_posts(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(classify(posts), path)
    finally:
        posts.unpersist()
    return spark.read.parquet(path)


def classifier_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy and class-weighted F1 (F1 is 0 where P or R is 0/0)."""
    p = predictions.select(F.col(label).alias("y"), F.col(prediction).alias("p"))
    true_counts = p.groupBy(F.col("y").alias("c")).agg(F.count("*").alias("n_true"))
    pred_counts = p.groupBy(F.col("p").alias("c")).agg(F.count("*").alias("n_pred"))
    hits = p.where(F.col("y") == F.col("p")).groupBy(F.col("y").alias("c")).agg(F.count("*").alias("tp"))
    per_class = (
        true_counts.join(pred_counts, "c", "left")
        .join(hits, "c", "left")
        .select("c", "n_true", F.coalesce("n_pred", F.lit(0)).alias("n_pred"), F.coalesce("tp", F.lit(0)).alias("tp"))
    )
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    rec = F.col("tp") / F.col("n_true")
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    return per_class.agg(
        (F.sum("tp") / F.sum("n_true")).alias("accuracy"),
        (F.sum(F.col("n_true") * f1) / F.sum("n_true")).alias("weighted_f1"),
    )


def topic_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: accuracy and class-weighted F1 of the topic classifier.

    Its predictions have a folder of their own, so those of :func:`classify_post_topics` stay readable.
    """
    return classifier_metrics(classify_post_topics(spark, data_dir, job_path(spark, data_dir, "posts-metrics")))


# -------------------------------------------------------------- embeddings --

#: Tasks that train word vectors side by side, whatever the corpus or the cluster.
WORD2VEC_PARTITIONS = 4


def fit_word2vec(
    tokens: DataFrame,
    seed: int = 42,
    vector_size: int = 100,
    window: int = 5,
    min_count: int = 5,
    partitions: int = WORD2VEC_PARTITIONS,
):
    """Skip-gram embeddings, one sentence per document.

    With ``partitions`` > 1 each partition updates its own copy and the copies are
    added up.  Raise it for a corpus that few tasks cannot train on in time; the vectors depend on it.
    """
    w2v = Word2Vec(
        vectorSize=vector_size,
        windowSize=window,
        minCount=min_count,
        maxIter=1,
        seed=seed,
        numPartitions=partitions,
        inputCol="tokens",
        outputCol="vec",
    )
    return w2v.fit(tokens)


def training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(tokens)`` of the training posts, one row per post."""
    return tokenized_posts(spark, data_dir).where(F.col("split") == "train").select("tokens")


def word_vectors(spark: SparkSession, data_dir: str, partitions: int = WORD2VEC_PARTITIONS) -> DataFrame:
    """``(word, vector)``: Word2Vec embeddings (size 100) of the training tokens."""
    tokens = training_tokens(spark, data_dir)
    model = fit_word2vec(tokens, partitions=partitions)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def nearest_words(vectors: DataFrame, word: str, n: int = 20) -> DataFrame:
    """The ``n`` words with the highest cosine to ``word``, itself excluded, ties by word.

    The query vector (one row of ``vector_size`` numbers) is fetched and used as
    a literal; every other word is scored in place.  An unknown word raises.
    """
    row = vectors.where(F.col("word") == word).select("vector").first()
    if row is None:
        raise ValueError(f"word not in the vocabulary: {word!r}")
    q = F.array(*[F.lit(float(x)) for x in row.vector])

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)

    v = F.col("vector")
    sim = dot(v, q) / (F.sqrt(dot(v, v)) * F.sqrt(dot(q, q)))
    return (
        vectors.where(F.col("word") != word)
        .select("word", sim.alias("similarity"))
        .orderBy(F.col("similarity").desc(), F.col("word").asc())
        .limit(n)
    )


def word_synonyms(spark: SparkSession, data_dir: str, word: str | None = None, n: int = 20) -> DataFrame:
    """Nearest words in the learned embedding; the default word is the most
    frequent training token (ties by smaller word).

    The training tokens feed both the word count and the fit, so they are kept
    (memory, then disk) until the model exists; the result reads only the model.
    """
    tokens = training_tokens(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if word is None:
            top = (
                tokens.select(F.explode("tokens").alias("word"))
                .groupBy("word")
                .count()
                .orderBy(F.col("count").desc(), F.col("word").asc())
                .first()
            )
            if top is None:
                raise ValueError("no training tokens")
            word = top.word
        model = fit_word2vec(tokens, partitions=WORD2VEC_PARTITIONS)
    finally:
        tokens.unpersist()
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    return nearest_words(vectors, word, n)


# ------------------------------------------------------- index, lines, sample --

def inverted_index(docs: DataFrame, key: str = "path", text_col: str = "text") -> DataFrame:
    """``(word, paths)``: every whitespace-separated word with the sorted keys of
    the documents containing it (each once)."""
    pairs = docs.select(key, F.explode(F.array_distinct(whitespace_words(F.col(text_col)))).alias("word"))
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list(key)).alias("paths"))


def posts_inverted_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The inverted index of all posts, also written as ``word TAB path,path,...`` lines."""
    out = f"{out_dir or job_path(spark, data_dir, 'posts')}/inverted_index"
    index = inverted_index(read_table(spark, data_dir, "posts"))
    write_table(index, out)
    result = spark.read.parquet(out)
    write_text(F.concat_ws("\t", "word", F.array_join("paths", ",")), result, f"{out}-text")
    return result


def line_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every distinct whole line."""
    return docs.select(F.explode(text_lines(F.col(text_col))).alias("line")).groupBy("line").agg(F.count("*").alias("n"))


def count_identical_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of identical lines over all posts, also written as ``line:n`` text."""
    out = f"{out_dir or job_path(spark, data_dir, 'posts')}/line_counts"
    write_table(line_counts(read_table(spark, data_dir, "posts")), out)
    result = spark.read.parquet(out)
    write_text(F.concat(F.col("line"), F.lit(":"), F.col("n").cast("string")), result, f"{out}-text")
    return result


#: Largest mean number of copies of a row; the table of probabilities covers every count that can occur below it.
MOST_COPIES = 100


def poisson_cdf(mean: float, tail: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) for k = 0, 1, ... until the tail is negligible."""
    out, p, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += p
        out.append(total)
        if 1.0 - total < tail or k > 10 * MOST_COPIES:
            return out
        k += 1
        p *= mean / k


def sample_rows(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Poisson sampling with replacement: each row appears k ~ Poisson(fraction)
    times, k drawn from a hash of (seed, key), so the sample does not depend on
    partitioning."""
    if not 0 <= fraction <= MOST_COPIES:
        raise ValueError(f"fraction must lie between 0 and {MOST_COPIES}, not {fraction}")
    cdf = F.array(*[F.lit(c) for c in poisson_cdf(fraction)])
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)
    k = F.size(F.filter(cdf, lambda c: c <= u))
    return df.withColumn("__k", k).where(F.col("__k") > 0).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__k")))
    ).drop("__k", "__copy")


def sample_topic_posts(
    spark: SparkSession, data_dir: str, substring: str = "rec.cycling", fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample with replacement of the posts whose path contains ``substring``."""
    posts = read_table(spark, data_dir, "posts").where(F.col("path").contains(substring))
    return sample_rows(posts.select("path", "text"), "path", fraction, seed)


# ----------------------------------------------------------- near duplicates --

def post_unit_vectors(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(doc, feature, u)``: every post's TF-IDF vector scaled to unit length."""
    return unit_rows(post_weights(spark, data_dir, num_features), doc="path", feature="bucket", weight="weight")


def near_duplicate_posts(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Every pair of posts with TF-IDF cosine >= ``threshold`` (exact)."""
    pairs = all_pairs_cosine(post_unit_vectors(spark, data_dir), threshold)
    return pairs.select(F.col("doc_a").alias("path_a"), F.col("doc_b").alias("path_b"), "cosine")


def approx_near_duplicate_posts(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.8, bits: int = 20, bands: int = 32, seed: int = 42
) -> DataFrame:
    """Near-duplicate pairs from banded SimHash signatures, verified exactly;
    reported pairs have cosine >= ``min_cosine``."""
    pairs = simhash_pairs(post_unit_vectors(spark, data_dir), bits, bands, seed, least=min_cosine)
    return pairs.where(F.col("cosine") >= min_cosine).select(
        F.col("doc_a").alias("path_a"), F.col("doc_b").alias("path_b"), "cosine"
    )


# DuckDB statements stating what each job returns.
_LABELS_SQL = """
WITH labelled AS (
  SELECT path, text, string_split(path, '/') AS parts FROM posts
), posts_l AS (
  SELECT path, text, parts[list_position(parts, 'corpus') + 1] AS split, parts[len(parts) - 1] AS topic FROM labelled
)
"""

POST_TOPIC_LABELS_SQL = _LABELS_SQL + "SELECT path, split, topic FROM posts_l"

_PIECES_SQL = _LABELS_SQL + """
, pieces AS (
  SELECT path, split, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS token FROM posts_l
)
"""

CORPUS_TOKEN_COUNTS_SQL = _PIECES_SQL + (
    "SELECT token, count(*) AS n FROM pieces WHERE split = 'train' AND NOT regexp_matches(token, '[0-9]') GROUP BY token"
)

ALL_POSTS_TOKEN_COUNTS_SQL = _PIECES_SQL + (
    "SELECT token, count(*) AS n FROM pieces WHERE NOT regexp_matches(token, '[0-9]') GROUP BY token"
)

RARE_TRAINING_TOKENS_SQL = _PIECES_SQL + (
    "SELECT token FROM pieces WHERE split = 'train' AND NOT regexp_matches(token, '[0-9]') "
    "GROUP BY token HAVING count(*) < 2"
)

POST_TOKENS_SQL = _LABELS_SQL + """
, rare AS (
  SELECT token FROM (SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS token FROM posts_l WHERE split = 'train')
  WHERE NOT regexp_matches(token, '[0-9]') GROUP BY token HAVING count(*) < 2
), arrs AS (
  SELECT path, regexp_extract_all(text, '[A-Za-z0-9_]+') AS arr FROM posts_l
), toks AS (
  SELECT path, lower(unnest(arr)) AS token, unnest(range(1, len(arr) + 1)) AS pos FROM arrs
), kept AS (
  SELECT path, list(token ORDER BY pos) AS tokens FROM toks
  WHERE NOT regexp_matches(token, '[0-9]') AND length(token) >= 2
    AND token NOT IN ('a','an','and','are','as','at','be','but','by','for','form','have','if','in','is','it',
                      'my','not','of','on','or','that','the','they','this','to','was','with')
    AND token NOT IN (SELECT token FROM rare)
  GROUP BY path
)
SELECT p.path, coalesce(k.tokens, []::VARCHAR[]) AS tokens FROM posts_l p LEFT JOIN kept k USING (path)
"""

TOPIC_LABEL_INDEX_SQL = _LABELS_SQL + """
SELECT topic, CAST(row_number() OVER (ORDER BY topic) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT topic FROM posts_l WHERE split = 'train')
"""

POSTS_INVERTED_INDEX_SQL = r"""
SELECT word, list_sort(list(DISTINCT path)) AS paths FROM (
  SELECT path, unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS word FROM posts)
WHERE word <> '' GROUP BY word
"""

COUNT_IDENTICAL_LINES_SQL = r"""
SELECT line, count(*) AS n FROM (
  SELECT unnest(string_split(CASE WHEN suffix(text, chr(10)) THEN text[1:length(text) - 1] ELSE text END, chr(10))) AS line
  FROM posts WHERE text <> '')
GROUP BY line
"""
