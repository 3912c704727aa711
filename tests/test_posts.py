import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from quarry.functions.text import filter_tokens, split_words, text_lines
from quarry.plans import posts as T


def test_tokenizer_fixtures(spark):
    df = spark.createDataFrame([("Café_x b2b, né!",)], "text string")
    pieces = df.select(split_words("text").alias("p")).first().p
    assert pieces == ["caf", "_x", "b2b", "n"]
    assert df.select(filter_tokens(split_words("text")).alias("t")).first().t == ["caf", "_x"]


def test_text_lines_rule(spark):
    df = spark.createDataFrame([("a\n\nb\n",), ("",), ("\n",), ("x",), ("a\r\nb",)], "text string")
    got = [r.l for r in df.select(text_lines("text").alias("l")).collect()]
    assert got == [["a", "", "b"], [], [""], ["x"], ["a\r", "b"]]


def test_metrics_fixture(spark):
    # Made-up labels and predictions.
    preds = spark.createDataFrame([("0", "0"), ("0", "0"), ("0", "1"), ("1", "1")], "label string, prediction string")
    row = T.classifier_metrics(preds).first()
    assert row.accuracy == pytest.approx(0.75)
    assert row.weighted_f1 == pytest.approx(0.766667, abs=1e-6)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_text_jobs_match_sql(spark, sf):
    d = data_dir(sf)
    con = duck(d)
    assert_same_rows(T.post_topic_labels(spark, d), con, T.POST_TOPIC_LABELS_SQL)
    assert_same_rows(T.corpus_token_counts(spark, d), con, T.CORPUS_TOKEN_COUNTS_SQL)
    assert_same_rows(T.rare_training_tokens(spark, d), con, T.RARE_TRAINING_TOKENS_SQL)
    assert_same_rows(T.post_tokens(spark, d), con, T.POST_TOKENS_SQL)
    assert_same_rows(T.topic_label_index(spark, d), con, T.TOPIC_LABEL_INDEX_SQL)
    assert_same_rows(T.posts_inverted_index(spark, d), con, T.POSTS_INVERTED_INDEX_SQL)
    assert_same_rows(T.count_identical_lines(spark, d), con, T.COUNT_IDENTICAL_LINES_SQL)


def _brute_weights(spark, d):
    """TF-IDF rows recomputed in plain Python from the job's tokens."""
    toks = {r.path: (r.split, r.tokens) for r in T.tokenized_posts(spark, d).collect()}
    vocab = sorted({t for _, ts in toks.values() for t in ts})
    hashing = HashingTF(numFeatures=1 << 18)
    bucket = {t: hashing.indexOf(t) for t in vocab}
    tf = {p: Counter(bucket[t] for t in ts) for p, (s, ts) in toks.items()}
    train = [p for p, (s, _) in toks.items() if s == "train"]
    m = len(train)
    dfc = Counter(b for p in train for b in tf[p])
    idf = lambda b: math.log((m + 1) / (dfc.get(b, 0) + 1))
    return {p: {b: c * idf(b) for b, c in v.items()} for p, v in tf.items()}


def test_tf_idf_matches_plain_python(spark):
    d = data_dir("sf0.01")
    want = _brute_weights(spark, d)
    got = {}
    for r in T.post_tf_idf(spark, d).collect():
        got.setdefault(r.path, {})[r.bucket] = r.weight
    assert set(got) == {p for p, v in want.items() if v}
    for p, v in got.items():
        assert v.keys() == want[p].keys()
        assert all(abs(v[b] - want[p][b]) < 1e-9 for b in v)


def test_near_duplicates_match_brute_force(spark):
    d = data_dir("sf0.01")
    w = _brute_weights(spark, d)
    paths = sorted(p for p, v in w.items() if any(x != 0 for x in v.values()))
    norm = {p: math.sqrt(sum(x * x for x in w[p].values())) for p in paths}
    want = {}
    for i, a in enumerate(paths):
        for b in paths[i + 1:]:
            dot = sum(x * w[b].get(k, 0.0) for k, x in w[a].items())
            c = dot / (norm[a] * norm[b])
            if c >= 0.9:
                want[(a, b)] = c
    got = {(r.path_a, r.path_b): r.cosine for r in T.near_duplicate_posts(spark, d).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)
    approx = {(r.path_a, r.path_b): r.cosine for r in T.approx_near_duplicate_posts(spark, d).collect()}
    assert all(c >= 0.8 for c in approx.values())
    strong = [k for k, c in want.items() if c >= 0.95]
    assert sum(k in approx for k in strong) >= 0.95 * len(strong)
    assert all(k in approx for k, c in want.items() if c > 1 - 1e-12)


def test_classifier_and_sampling(spark):
    d = data_dir("sf0.01")
    preds = T.classify_post_topics(spark, d)
    n_test = T.labelled_posts(spark, d).where("split = 'test'").count()
    assert preds.count() == n_test
    m = T.topic_classifier_metrics(spark, d).first()
    assert m.accuracy > 1 / 20 * 3
    s1 = sorted(r.path for r in T.sample_topic_posts(spark, d).collect())
    s2 = sorted(r.path for r in T.sample_topic_posts(spark, d).collect())
    assert s1 == s2
    cand = T.labelled_posts(spark, d).where(F.col("path").contains("rec.cycling")).count()
    assert abs(len(s1) - 0.1 * cand) <= 4 * math.sqrt(0.1 * cand) + 1
    assert all("rec.cycling" in p for p in s1)


def test_term_weights_for_words(spark):
    d = data_dir("sf0.01")
    rows = {r.word: (r.bucket, r.weight) for r in T.term_weights_for_words(spark, d).collect()}
    htf = HashingTF(numFeatures=1 << 18)
    assert set(rows) == {"you", "do", "we"}
    assert all(rows[w][0] == htf.indexOf(w) for w in rows)


def test_word_neighbours_share_topics(spark):
    d = data_dir("sf0.01")
    tokens = T.tokenized_posts(spark, d).where("split = 'train'")
    vectors = T.word_vectors(spark, d).persist()
    vocab = {r.word for r in vectors.select("word").collect()}
    topic_of = {}
    counts = tokens.select("topic", F.explode("tokens").alias("w")).groupBy("w", "topic").count().collect()
    best = {}
    for r in counts:
        if r.w in vocab and r["count"] > best.get(r.w, (0, None))[0]:
            best[r.w] = (r["count"], r.topic)
    topic_of = {w: t for w, (_, t) in best.items()}
    n_topics = len({t for t in topic_of.values()})
    frequent = sorted(vocab, key=lambda w: -best[w][0])[:30]
    same = total = 0
    for w in frequent:
        for r in T.nearest_words(vectors, w, 10).collect():
            same += topic_of[r.word] == topic_of[w]
            total += 1
    assert same / total > 1 / n_topics
    with pytest.raises(ValueError):
        T.nearest_words(vectors, "no-such-word-here", 5)


def test_weights_of_three_words(spark):
    d = data_dir("sf0.01")
    tokens = [r.tokens for r in T.tokenized_posts(spark, d).where("split = 'train'").select("tokens").collect()]
    hashing = HashingTF(numFeatures=1 << 18)
    frequent = Counter(t for ts in tokens for t in ts).most_common(1)[0][0]
    words = [frequent, "nowhere-seen", frequent]
    got = {r.word: (r.bucket, r.weight) for r in T.term_weights(spark, d, words).collect()}
    for word, times in ((frequent, 2), ("nowhere-seen", 1)):
        bucket = hashing.indexOf(word)
        df = sum(any(hashing.indexOf(t) == bucket for t in set(ts)) for ts in tokens)
        assert got.pop(word) == (bucket, pytest.approx(times * math.log((len(tokens) + 1) / (df + 1))))
    assert not got
