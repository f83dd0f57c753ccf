"""Check that every query expressible in SQL returns the same rows and types as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.queries import (
    archive,
    archive_sql,
    articles,
    articles_sql,
    duplicates,
    duplicates_sql,
    meters,
    meters_sql,
    news,
    news_sql,
    popularity,
    popularity_sql,
    streams,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    meters.meter_report_run: meters_sql.EXPORT_PROFILE,
    meters.meter_profile_job: meters_sql.PROFILE,
    meters.meter_normalize_job: meters_sql.SCALED_READINGS,
    meters.meter_file_ingest: meters_sql.CLASSIFIED_LINES,
    meters.meter_missing_value_audit: meters_sql.MISSING_VALUE_AUDIT,
    meters.meter_load_profile: meters_sql.LOAD_PROFILE,
    meters.meter_daily_energy: meters_sql.DAILY_ENERGY,
    meters.meter_gap_fill_job: meters_sql.MINUTE_SERIES,
    meters.meter_delivery_drift: meters_sql.INCOMING_DATA_DRIFT,
    meters.meter_correlations: meters_sql.CORRELATIONS,
    meters.meter_outliers: meters_sql.OUTLIERS,
    meters.scan_csv_delimited: meters_sql.EXPORT_CELLS,
    meters.sink_delimited_text: meters_sql.CONCATENATED_LINES,
    meters.null_sentinel: meters_sql.NULL_NORMALIZED_READINGS,
    meters.drop_incomplete_rows: meters_sql.COMPLETE_READINGS,
    meters.cast_columns: meters_sql.FLOAT_READINGS,
    meters.column_extents: meters_sql.MEASURE_RANGES,
    meters.column_moments: meters_sql.MOMENTS,
    meters.minmax_normalize: meters_sql.SCALED_READINGS,
    articles.article_report_run: articles_sql.REPORT_LINES,
    articles.article_word_count_job: articles_sql.WORD_COUNTS,
    articles.article_daily_word_count_job: articles_sql.DAILY_WORD_COUNTS,
    articles.article_day_share_job: articles_sql.DAY_SHARES,
    articles.article_author_share_job: articles_sql.AUTHOR_SHARES,
    articles.article_keyword_job: articles_sql.KEYWORD_MATCHES,
    articles.article_csv_round_trip: articles_sql.EXPORTED_ARTICLES,
    articles.article_keywords_tfidf: articles_sql.TFIDF_KEYWORDS,
    articles.article_keyword_trend: articles_sql.KEYWORD_TREND,
    articles.scan_csv_inferred: articles_sql.EXPORTED_ARTICLES,
    articles.sink_report_lines: articles_sql.AUTHOR_SHARE_LINES,
    articles.filter_keyword: articles_sql.KEYWORD_ROWS,
    articles.join_group_totals: articles_sql.AUTHOR_COUNTS,
    articles.share_by_day: articles_sql.DAY_SHARES,
    articles.share_by_author_day: articles_sql.AUTHOR_SHARES,
    articles.word_count: articles_sql.CONTENT_WORD_COUNTS,
    articles.word_count_by_day: articles_sql.DAILY_CONTENT_WORD_COUNTS,
    articles.sort_by_count: articles_sql.CONTENT_WORD_COUNTS,
    articles.sort_multi_key: articles_sql.DAILY_CONTENT_WORD_COUNTS,
    articles.parse_date_or_default: articles_sql.PUBLISH_DAYS,
    articles.tokenize_words: articles_sql.CONTENT_TOKENS,
    articles.explode_tokens: articles_sql.TITLE_TOKENS,
    news.news_report_run: news_sql.REPORT_RECORD_COUNTS,
    news.news_word_count_job: news_sql.WORD_COUNTS,
    news.news_top_word_by_day_job: news_sql.TOP_WORD_BY_DAY,
    news.news_top_word_by_topic_job: news_sql.TOP_WORD_BY_TOPIC,
    news.news_sentiment_job: news_sql.SENTIMENT_BY_TOPIC,
    news.news_cooccurrence_job: news_sql.COOCCURRENCE,
    news.news_file_ingest: news_sql.LOADED_STORIES,
    news.news_file_type_inference: news_sql.INFERRED_TYPES,
    news.news_word_count_merge: news_sql.MERGED_WORD_COUNTS,
    news.news_history_run: news_sql.STORY_VERSIONS,
    news.news_saved_search_matches: news_sql.SAVED_SEARCH_MATCHES,
    news.news_search_run: news_sql.RELEVANT_STORIES,
    news.news_top_words_preview: news_sql.TOP_HEADLINE_WORDS,
    news.news_top_words_by_topic: news_sql.TOP_WORDS_BY_TOPIC,
    news.news_cooccurrence_matrix: news_sql.TITLE_MATRICES,
    news.news_title_headline_jaccard: news_sql.TITLE_HEADLINE_OVERLAP,
    news.news_syndication: news_sql.SYNDICATION,
    news.news_scoops: news_sql.FIRST_PUBLISHER_STATS,
    news.news_sentiment_trend: news_sql.SENTIMENT_TREND,
    news.news_word_associations: news_sql.WORD_ASSOCIATIONS,
    news.news_trending_words: news_sql.TRENDING_WORDS,
    news.word_graph_rank: news_sql.WORD_CENTRALITY,
    news.frequent_word_sets: news_sql.FREQUENT_ITEMSETS,
    news.title_association_rules: news_sql.TITLE_ASSOCIATION_RULES,
    news.approx_frequent_word_pairs: news_sql.FREQUENT_HEADLINE_PAIRS,
    news.sink_csv: news_sql.EXPORTED_STORIES,
    news.project_columns: news_sql.SENTIMENT_GAPS,
    news.filter_rows: news_sql.MARKET_STORIES,
    news.filter_all_tokens: news_sql.STORIES_WITH_WORDS,
    news.word_pairs: news_sql.TITLE_LOWER_TRIANGLE,
    news.word_count_by_topic: news_sql.TOPIC_WORD_COUNTS,
    news.sentiment_by_topic: news_sql.SENTIMENT_BY_TOPIC,
    news.cooccurrence_counts: news_sql.TITLE_COOCCURRENCE,
    news.cooccurrence_matrix: news_sql.HEADLINE_MATRICES,
    news.top_word_by_day: news_sql.TOP_TITLE_WORD_BY_DAY,
    news.top_word_by_topic: news_sql.TOP_TITLE_WORD_BY_TOPIC,
    news.top_words_by_topic: news_sql.TOP_TITLE_WORDS_BY_TOPIC,
    news.preview_top: news_sql.TOP_TITLE_WORDS,
    news.day_key: news_sql.PUBLISH_DAYS,
    news.tokenize_whitespace: news_sql.HEADLINE_TOKENS,
    news.strip_non_letters: news_sql.STRIPPED_STORIES,
    news.jaccard: news_sql.TITLE_HEADLINE_JACCARD,
    popularity.popularity_hourly_job: popularity_sql.HOURLY_MEANS,
    popularity.popularity_daily_job: popularity_sql.WIDE_DAILY_MEANS,
    popularity.popularity_timeline_job: popularity_sql.TIMELINE,
    popularity.popularity_shard_audit: popularity_sql.SHARD_AUDIT,
    popularity.popularity_platform_lineup: popularity_sql.DAILY_MEANS_BY_PLATFORM,
    popularity.popularity_topic_curves: popularity_sql.TOPIC_CURVES,
    popularity.popularity_half_life: popularity_sql.HALF_LIVES,
    popularity.popularity_top_stories: popularity_sql.TOP_STORIES,
    popularity.sentiment_popularity_correlation: popularity_sql.SENTIMENT_CORRELATION,
    popularity.news_source_scorecard: popularity_sql.SOURCE_SCORECARD,
    popularity.union_shards: popularity_sql.UNIONED_SHARDS,
    popularity.join_on_key: popularity_sql.FINAL_SHARES_BY_PLATFORM,
    popularity.popularity_hourly: popularity_sql.HOURLY_MEANS,
    popularity.popularity_daily: popularity_sql.DAILY_MEANS,
    archive.archive_extract_job: archive_sql.EXTRACTED_DOCUMENTS,
    archive.document_clean_job: archive_sql.CLEANED_DOCUMENTS,
    archive.archive_file_decode: archive_sql.DECODED_FILES,
    archive.archive_document_upsert: archive_sql.MERGED_STORE,
    archive.archive_file_listing: archive_sql.FILE_SIZES,
    archive.delivery_repack_run: archive_sql.REPACKED_RECORDS,
    archive.scan_csv_quoted: archive_sql.EXPORTED_DOCUMENTS,
    archive.scan_text_directory: archive_sql.FILE_TEXTS,
    archive.extract_tagged_records: archive_sql.TAGGED_RECORDS,
    archive.collapse_whitespace: archive_sql.COLLAPSED_BODIES,
    archive.clean_text: archive_sql.CLEANED_DOCUMENTS,
    duplicates.shingle_containment_job: duplicates_sql.CONTAINMENT,
    duplicates.containment_candidates_run: duplicates_sql.CONTAINMENT_CANDIDATES,
    duplicates.term_incidence_job: duplicates_sql.TERM_INCIDENCE,
    duplicates.linear_minhash_job: duplicates_sql.TERM_HASHES,
    duplicates.word_candidates_run: duplicates_sql.TERM_CANDIDATES,
    duplicates.archive_near_duplicates_run: duplicates_sql.INCOMING_CANDIDATES,
    duplicates.document_ordered_shingles: duplicates_sql.POSITIONAL_SHINGLES,
    duplicates.sorted_shingle_vocabulary: duplicates_sql.SORTED_VOCABULARY,
    duplicates.shingle_incidence_matrix: duplicates_sql.SHINGLE_MATRIX,
    duplicates.permutation_minhash: duplicates_sql.FIRST_POSITIONS,
    duplicates.band_jaccard_pairs: duplicates_sql.HIGH_THRESHOLD_BAND_OVERLAPS,
    duplicates.lsh_band_buckets: duplicates_sql.SHARED_BUCKETS,
    duplicates.verified_near_duplicates: duplicates_sql.VERIFIED_PAIRS,
    duplicates.document_similarity_join: duplicates_sql.SIMILAR_PAIRS,
    duplicates.document_nearest_neighbors: duplicates_sql.NEAREST_NEIGHBORS,
    duplicates.lsh_band_tuning: duplicates_sql.BAND_TUNING,
    duplicates.archive_matches_in_store: duplicates_sql.INCOMING_DUPLICATES,
    duplicates.archive_refresh_run: duplicates_sql.REFRESHED_PAIRS,
    duplicates.document_shared_passages: duplicates_sql.SHARED_PASSAGES,
    duplicates.near_duplicate_clusters: duplicates_sql.CLUSTERS,
    duplicates.shingle_containment: duplicates_sql.CONTAINMENT_CELLS,
    duplicates.lsh_bucket_pairs: duplicates_sql.TERM_CANDIDATES,
    duplicates.lsh_band_jaccard_pairs: duplicates_sql.LOW_THRESHOLD_BAND_OVERLAPS,
    duplicates.shingle_vocabulary: duplicates_sql.SHINGLE_VOCABULARY,
    duplicates.union_distinct_pairs: duplicates_sql.SHINGLE_CANDIDATES,
    duplicates.shingles_ordered: duplicates_sql.SHINGLE_ARRAYS,
    duplicates.shingles_sorted: duplicates_sql.SORTED_SHINGLES,
    duplicates.term_incidence: duplicates_sql.TERM_CELLS,
    duplicates.incidence_matrix: duplicates_sql.TERM_TILES,
    duplicates.minhash_linear: duplicates_sql.TERM_SIGNATURES,
    duplicates.minhash_permutation: duplicates_sql.PERMUTATION_SIGNATURES,
    duplicates.lsh_bands: duplicates_sql.SHINGLE_BANDS,
    duplicates.near_duplicate_candidates: duplicates_sql.SHINGLE_CANDIDATES,
    streams.stream_meter_profile: meters_sql.PROFILE_BY_METER,
    streams.stream_meter_hourly_load: meters_sql.HOURLY_LOAD,
    streams.stream_meter_outages: meters_sql.OUTAGES,
    streams.stream_article_keyword_alerts: articles_sql.KEYWORD_ALERTS,
    streams.stream_news_top_words: news_sql.WEEKLY_TOP_WORDS,
    streams.stream_news_sentiment_windows: news_sql.SENTIMENT_WINDOWS,
    streams.stream_news_latest: news_sql.LATEST_STORIES,
    streams.stream_popularity_milestones: popularity_sql.MILESTONES,
    streams.stream_archive_ingest: archive_sql.FILE_SUMMARIES,
    streams.stream_near_duplicates: duplicates_sql.DUPLICATE_FLAGS,
}


@pytest.fixture(scope="module", params=["stored_tables", "awkward_tables"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since each is latency-bound."""
    data_dir = request.getfixturevalue(request.param)

    def compare(query):
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    cases = (
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    )
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()
