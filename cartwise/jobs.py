"""Registry of the jobs by name, and a command line to run one.

    python -m cartwise <job> <data_dir> [--rows N]

runs one job over the Parquet tables in ``data_dir`` and prints its first
rows.  Every job takes a session and that folder and returns a DataFrame.
"""

from __future__ import annotations

from cartwise.plans import chain, evaluation, mining, models, prepare, purchases, suggestions
from cartwise.streaming import ingest as stream_ingest
from cartwise.streaming import item_counts as stream_counts
from cartwise.streaming import scoring as stream_scoring

JOBS = {
    "purchase_view": purchases.purchase_view,
    "segment_lines": purchases.segment_lines,
    "chosen_segment_purchases": purchases.chosen_segment_purchases,
    "net_quantity": purchases.net_quantity,
    "net_baskets": purchases.net_baskets,
    "line_baskets": purchases.line_baskets,
    "basket_matrix": purchases.basket_matrix,
    "basket_shape": purchases.basket_shape,
    "segment_catalogue": purchases.segment_catalogue,
    "basket_descriptions": purchases.basket_descriptions,
    "customers_in_many_segments": purchases.customers_in_many_segments,
    "compare_basket_policies": purchases.compare_basket_policies,
    "basket_flags": purchases.basket_flags,
    "customer_segment_pairs": purchases.customer_segment_pairs,
    "item_support_by_segment": purchases.item_support_by_segment,
    "basket_size_quantiles": purchases.basket_size_quantiles,
    "similar_items": purchases.similar_items,
    "customer_purchase_groups": purchases.customer_purchase_groups,
    "capped_itemsets": mining.capped_itemsets,
    "apriori_itemsets": mining.apriori_itemsets,
    "fpgrowth_itemsets": mining.fpgrowth_itemsets,
    "confidence_rules": mining.confidence_rules,
    "lift_rules": mining.lift_rules,
    "rule_lift_class": mining.rule_lift_class,
    "rank_rules": mining.rank_rules,
    "labelled_top_rules": mining.labelled_top_rules,
    "net_basket_itemsets": mining.net_basket_itemsets,
    "apriori_description_rules": mining.apriori_description_rules,
    "approx_frequent_items": mining.approx_frequent_items,
    "sampled_segment_rules": mining.sampled_segment_rules,
    "train_segment_models": models.train_segment_models,
    "model_catalog": models.model_catalog,
    "load_segment_models": models.load_segment_models,
    "retrain_one_segment": models.retrain_one_segment,
    "description_models": models.description_models,
    "model_changes": models.model_changes,
    "suggest_items": suggestions.suggest_items,
    "suggest_recent_purchases": suggestions.suggest_recent_purchases,
    "suggestion_summary": suggestions.suggestion_summary,
    "resuggested_past_purchases": suggestions.resuggested_past_purchases,
    "suggestion_uptake": suggestions.suggestion_uptake,
    "score_uploaded_baskets": suggestions.score_uploaded_baskets,
    "upload_quality_report": suggestions.upload_quality_report,
    "report_delimited_export": suggestions.report_delimited_export,
    "publish_suggestions": suggestions.publish_suggestions,
    "expire_suggestion_reports": suggestions.expire_suggestion_reports,
    "explain_suggestions": evaluation.explain_suggestions,
    "threshold_sweep": evaluation.threshold_sweep,
    "backtest_suggestions": evaluation.backtest_suggestions,
    "uploaded_basket_uptake": evaluation.uploaded_basket_uptake,
    "workbook_ingest": prepare.workbook_ingest,
    "suggest_from_export": chain.suggest_from_export,
    "drop_null_customers": prepare.drop_null_customers,
    "country_line_counts": prepare.country_line_counts,
    "distinct_customers_by_country": prepare.distinct_customers_by_country,
    "approx_distinct_customers_by_country": prepare.approx_distinct_customers_by_country,
    "first_seen_country_codes": prepare.first_seen_country_codes,
    "block_segments": prepare.block_segments,
    "segment_override": prepare.segment_override,
    "shared_segment_codes": prepare.shared_segment_codes,
    "customer_dimension": prepare.customer_dimension,
    "item_dimension": prepare.item_dimension,
    "region_population": prepare.region_population,
    "top_regions": prepare.top_regions,
    "segment_dimension": prepare.segment_dimension,
    "build_fact_table": prepare.build_fact_table,
    "merge_export_into_star": prepare.merge_export_into_star,
    "standardize_export_lines": prepare.standardize_export_lines,
    "description_conflicts": prepare.description_conflicts,
    "late_export_lines": prepare.late_export_lines,
    "ingest_export_lines": prepare.ingest_export_lines,
    "prepare_star_schema": prepare.prepare_star_schema,
    "table_profile": prepare.table_profile,
    "validate_star_tables": prepare.validate_star_tables,
    "write_star_delimited": prepare.write_star_delimited,
    "stream_ingest_export": stream_ingest.stream_ingest_export,
    "stream_item_basket_counts": stream_counts.stream_item_basket_counts,
    "stream_score_new_purchases": stream_scoring.stream_score_new_purchases,
}
