"""Maps each job that can be expressed in SQL to its reference query."""

from martline.banking import queries as banking
from martline.banking import sql as banking_sql
from martline.counters import queries as counters
from martline.counters import sql as counters_sql
from martline.offers import queries as offers
from martline.offers import sql as offers_sql
from martline.orders import queries as orders
from martline.orders import sql as orders_sql
from martline.plans import queries as plans
from martline.plans import sql as plans_sql
from martline.vault import queries as vault
from martline.vault import sql as vault_sql

REFERENCE_SQL_BY_JOB = {
    offers.offer_trigger_stream: offers_sql.TRIGGERS_AT_CLOCK,
    offers.offer_inspect_stream: offers_sql.DECODED_OFFERS,
    offers.offer_triggers_on_arrival_stream: offers_sql.TRIGGERS_ON_ARRIVAL,
    offers.offer_push_once_stream: offers_sql.FIRST_PUSHES,
    offers.offer_trigger_messages: offers_sql.PUSH_MESSAGES,
    offers.offer_feedback_append: offers_sql.FEEDBACK_ROWS,
    offers.offer_latest_snapshot: offers_sql.LAST_DAY_TRIGGERS,
    offers.offer_quarantine: offers_sql.MALFORMED_OFFERS,
    offers.subscribers_distinct: offers_sql.DISTINCT_SUBSCRIPTIONS,
    offers.subscribers_preview: offers_sql.FIRST_SUBSCRIPTIONS,
    offers.offer_outcomes_daily: offers_sql.DAILY_OUTCOMES,
    offers.active_campaign_reach: offers_sql.CAMPAIGN_REACH,
    orders.order_staging_stream: orders_sql.ENRICHED_ORDERS,
    orders.order_events_upsert: orders_sql.LATEST_EVENTS,
    orders.order_lines_flatten: orders_sql.ORDER_LINES,
    orders.menu_catalog: orders_sql.MENU_ITEMS,
    orders.order_quarantine: orders_sql.QUARANTINED_ORDERS,
    orders.missing_lookup_keys: orders_sql.MISSING_KEYS,
    orders.enriched_orders_republish: orders_sql.REPUBLISHED_ORDERS,
    orders.order_stale_overwrites: orders_sql.STALE_OVERWRITES,
    orders.order_intake_hourly_stream: orders_sql.HOURLY_INTAKE,
    vault.vault_load_stream: vault_sql.ORDER_LINES_WITH_KEYS,
    vault.vault_quarantine: vault_sql.SKIPPED_MESSAGES,
    vault.keyed_orders_republish: vault_sql.MESSAGES_WITH_KEYS,
    vault.vault_integrity_report: vault_sql.HUB_COVERAGE,
    vault.vault_hub_user: vault_sql.USER_HUB,
    vault.vault_hub_product: vault_sql.PRODUCT_HUB,
    vault.vault_hub_category: vault_sql.CATEGORY_HUB,
    vault.vault_hub_restaurant: vault_sql.RESTAURANT_HUB,
    vault.vault_hub_order: vault_sql.ORDER_HUB,
    vault.vault_link_order_product: vault_sql.ORDER_PRODUCT_LINK,
    vault.vault_link_order_user: vault_sql.ORDER_USER_LINK,
    vault.vault_link_product_restaurant: vault_sql.PRODUCT_RESTAURANT_LINK,
    vault.vault_link_product_category: vault_sql.PRODUCT_CATEGORY_LINK,
    vault.vault_sat_user_names: vault_sql.USER_NAMES,
    vault.vault_sat_product_names: vault_sql.PRODUCT_NAMES,
    vault.vault_sat_restaurant_names: vault_sql.RESTAURANT_NAMES,
    vault.vault_sat_order_cost: vault_sql.ORDER_COSTS,
    vault.vault_sat_order_status: vault_sql.ORDER_STATUSES,
    vault.vault_incremental_merge: vault_sql.MERGE_COUNTS,
    vault.vault_takeover: vault_sql.MIGRATED_VAULT,
    vault.counter_marts_fallback_merge: vault_sql.COUNTER_RECONCILIATION,
    vault.vault_key_lookup: vault_sql.RESOLVED_KEYS,
    vault.vault_current_orders: vault_sql.CURRENT_ORDERS,
    vault.vault_product_counters: vault_sql.PRODUCT_COUNTERS_BY_NAME,
    vault.vault_category_counters: vault_sql.CATEGORY_COUNTERS_BY_NAME,
    vault.vault_link_conflicts: vault_sql.LINK_CONFLICTS,
    vault.vault_status_history: vault_sql.STATUS_HISTORY,
    vault.restaurant_daily_revenue: vault_sql.DAILY_REVENUE,
    counters.counter_marts_stream: counters_sql.BOTH_MARTS,
    counters.counters_once_per_order_stream: counters_sql.ONCE_PER_ORDER_TOTALS,
    counters.product_counters_rebuild: counters_sql.PRODUCT_COUNTERS,
    counters.category_counters_daily_merge: counters_sql.DAILY_CATEGORY_CHANGES,
    counters.counters_reconcile: counters_sql.MISMATCHED_USERS,
    counters.product_popularity: counters_sql.POPULAR_PRODUCTS,
    counters.category_popularity: counters_sql.CATEGORY_SHARES,
    counters.user_favourite_categories: counters_sql.FAVOURITE_CATEGORIES,
    banking.rates_incremental_load: banking_sql.NEXT_RATES,
    banking.transactions_incremental_load: banking_sql.NEXT_TRANSACTIONS,
    banking.staging_catch_up: banking_sql.ROWS_RECEIVED_PER_DAY,
    banking.staging_compaction: banking_sql.COMPACTED_PERIODS,
    banking.transactions_csv_load: banking_sql.LOADED_TRANSACTION_LINES,
    banking.transactions_csv_rejects: banking_sql.REJECTED_TRANSACTION_LINES,
    banking.rates_csv_load: banking_sql.VALIDATED_RATE_LINES,
    banking.transactions_csv_export: banking_sql.EXPORTED_LINES,
    banking.staging_constraint_report: banking_sql.CONSTRAINT_VIOLATIONS,
    banking.workflow_marks_read: banking_sql.SAVED_WATERMARKS,
    banking.workflow_marks_replace: banking_sql.REPLACED_SETTINGS,
    banking.transactions_missed_by_mark: banking_sql.MISSED_TRANSACTIONS,
    banking.global_metrics_daily_load: banking_sql.ONE_DAY_METRICS,
    banking.global_metrics_backfill: banking_sql.BACKFILLED_MART,
    banking.global_metrics_late_restatement: banking_sql.RESTATED_FIGURES,
    banking.global_metrics_latest_rate: banking_sql.CORRECTED_METRICS,
    banking.global_metrics_stream: banking_sql.DAILY_METRICS,
    banking.operation_status_stream: banking_sql.CURRENT_OPERATIONS,
    banking.dashboard_weekly_metrics: banking_sql.WEEKLY_METRICS,
    banking.transactions_in_base_currency: banking_sql.CONVERTED_TRANSACTIONS,
    banking.rate_coverage_gaps: banking_sql.RATE_GAPS,
    plans.order_chain_stream: plans_sql.CHAIN_MARTS,
    plans.bank_source_to_mart: plans_sql.MART_OF_STAGED_ROWS,
    plans.topic_poll_ranges: plans_sql.POLL_RANGES,
    plans.load_batch_boundaries: plans_sql.RELOAD_BATCHES,
}
