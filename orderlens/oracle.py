"""Plain-SQL statements of results whose values are fixed, for checking with DuckDB.

Each statement reads the raw exports as tables named after them (``purchases``,
``order_reviews`` ...) and returns what the Spark operator of the same name returns.
The statements live beside their operators; this module only lists them.
"""

from __future__ import annotations

from orderlens.operators import catalog, delivery_risk, funnel, leads, periods, repeat, returns, segments, sentiment, warehouse
from orderlens.plans import jobs
from orderlens.streaming import orders as streams


def queries() -> dict[str, str]:
    return {
        "fact_orders": warehouse.FACT_ORDERS_SQL,
        "dim_customer": warehouse.DIM_CUSTOMER_SQL,
        "dim_product": warehouse.DIM_PRODUCT_SQL,
        "dim_seller": warehouse.DIM_SELLER_SQL,
        "dim_date": warehouse.DIM_DATE_SQL,
        "fact_marketing_funnel": warehouse.FACT_MARKETING_FUNNEL_SQL,
        "order_payment_totals": warehouse.ORDER_PAYMENT_TOTALS_SQL,
        "latest_review_per_order": warehouse.LATEST_REVIEW_PER_ORDER_SQL,
        "order_funnel_stages": warehouse.ORDER_FUNNEL_STAGES_SQL,
        "untranslated_categories": warehouse.UNTRANSLATED_CATEGORIES_SQL,
        "key_violations": warehouse.KEY_VIOLATIONS_SQL,
        "funnel_stage_counts": funnel.FUNNEL_STAGE_COUNTS_SQL,
        "funnel_drop_off": funnel.FUNNEL_DROP_OFF_SQL,
        "monthly_funnel_stage_counts": funnel.MONTHLY_FUNNEL_STAGE_COUNTS_SQL,
        "funnel_by_order_status": funnel.FUNNEL_BY_ORDER_STATUS_SQL,
        "funnel_by_customer_state": funnel.FUNNEL_BY_CUSTOMER_STATE_SQL,
        "delivery_days_by_review_score": funnel.DELIVERY_DAYS_BY_REVIEW_SCORE_SQL,
        "delivery_vs_estimate_by_review_score": funnel.DELIVERY_VS_ESTIMATE_BY_REVIEW_SCORE_SQL,
        "time_to_convert": funnel.TIME_TO_CONVERT_SQL,
        "cohort_retention": funnel.COHORT_RETENTION_SQL,
        "cohort_retention_by_person": funnel.COHORT_RETENTION_BY_PERSON_SQL,
        "cohort_retention_rates": funnel.COHORT_RETENTION_RATES_SQL,
        "written_reviews": sentiment.WRITTEN_REVIEWS_SQL,
        "lexicon_sentiment": sentiment.LEXICON_SENTIMENT_SQL,
        "sentiment_agreement": sentiment.SENTIMENT_AGREEMENT_SQL,
        "sentiment_distribution": sentiment.SENTIMENT_DISTRIBUTION_SQL,
        "monthly_review_sentiment": sentiment.MONTHLY_REVIEW_SENTIMENT_SQL,
        "review_answer_hours": sentiment.REVIEW_ANSWER_HOURS_SQL,
        "customer_rfm": segments.CUSTOMER_RFM_SQL,
        "customer_rfm_by_person": segments.CUSTOMER_RFM_BY_PERSON_SQL,
        "rfm_scaled": segments.RFM_SCALED_SQL,
        "approx_persons_by_period": periods.PERSONS_BY_PERIOD_SQL,
        "lead_conversion": leads.LEAD_CONVERSION_SQL,
        "lead_conversion_by_month": leads.LEAD_CONVERSION_BY_MONTH_SQL,
        "repeat_purchase_by_late_delivery": repeat.REPEAT_PURCHASE_BY_LATE_DELIVERY_SQL,
        "repeat_purchase_by_review_sentiment": repeat.REPEAT_PURCHASE_BY_REVIEW_SENTIMENT_SQL,
        "repeat_purchase_by_complaint_phrase": repeat.REPEAT_PURCHASE_BY_COMPLAINT_PHRASE_SQL,
        "time_to_repeat": returns.TIME_TO_REPEAT_SQL,
        "late_delivery_causes": delivery_risk.LATE_DELIVERY_CAUSES_SQL,
        "funnel_report": funnel.FUNNEL_DROP_OFF_SQL,
        "category_review_scores": catalog.CATEGORY_REVIEW_SCORES_SQL,
        "seller_delivery_scores": catalog.SELLER_DELIVERY_SCORES_SQL,
        "state_delivery_scores": catalog.STATE_DELIVERY_SCORES_SQL,
        "approval_by_payment_type": catalog.APPROVAL_BY_PAYMENT_TYPE_SQL,
        "build_warehouse": jobs.BUILD_WAREHOUSE_SQL,
        "raw_input_validation": jobs.RAW_INPUT_VALIDATION_SQL,
        "warehouse_csv_export": warehouse.FACT_ORDERS_SQL,
        "streaming_lead_conversion": leads.LEAD_CONVERSION_SQL,
        "streaming_review_scoring": streams.STREAMING_REVIEW_SCORING_SQL,
    }
