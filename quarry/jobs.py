"""The catalogue of runnable jobs: name -> function ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import faces, numbers, people, plays, posts, purchases, recommend, scores, search
from quarry.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (numbers, plays, recommend, purchases, scores, people, search, posts, faces, streams)

_NAMES = {
    numbers: ["explode_number_lines", "median_of_numbers", "unpaired_number", "top_five_numbers", "approx_median_of_numbers"],
    plays: [
        "ingest_plays", "parse_artist_names", "parse_artist_aliases", "alias_name_pairs", "user_play_history",
        "artist_play_totals", "play_id_stats", "distinct_artists_played", "first_hundred_users",
        "top_listeners_per_artist", "listener_profiles", "artist_chart", "approx_listeners_per_artist",
        "approx_play_count_quantiles", "resolve_alias_chains", "similar_artists",
        "rolling_artist_listeners",
    ],
    recommend: [
        "recommend_artists_for_user", "recommend_artists_for_users", "recommender_grid_auc", "popularity_baseline_auc",
        "popularity_pair_wins", "implicit_als_factors", "score_user_artist_pairs", "split_plays_train_test",
        "sample_negative_artists", "recommend_from_saved_model", "recommender_planted_auc",
    ],
    purchases: [
        "ingest_purchases", "daily_purchase_totals", "buyer_day_purchase_total", "largest_purchase",
        "purchases_at_max_amount", "max_amount_per_day", "site_sales_report",
    ],
    scores: ["load_scores_top_four", "top_five_scores_per_name", "top_five_scores_padded"],
    people: ["people_text_age_filter", "typed_people_age_filter", "person_field_maps", "json_people_to_parquet"],
    search: ["search_log_rank_filter", "word_length_and_count", "search_posts"],
    posts: [
        "post_topic_labels", "corpus_token_counts", "rare_training_tokens", "post_tokens", "post_term_frequencies",
        "post_tf_idf", "term_weights_for_words", "topic_label_index", "classify_post_topics",
        "topic_classifier_metrics", "word_vectors", "word_synonyms", "posts_inverted_index", "count_identical_lines",
        "sample_topic_posts", "near_duplicate_posts", "approx_near_duplicate_posts", "scan_whole_post_files",
    ],
    faces: ["decode_face_files", "face_pixel_vectors", "center_face_vectors", "reduce_face_images", "face_projection", "recognise_faces"],
    streams: [
        "stream_ingest_plays", "stream_artist_totals", "stream_daily_user_plays", "stream_hourly_artist_plays",
        "stream_post_token_counts", "stream_daily_purchase_totals", "stream_last_played",
    ],
}

JOBS: dict[str, Job] = {name: getattr(module, name) for module in _MODULES for name in _NAMES[module]}
