"""Registry of the jobs that run on a data directory, keyed by name.

Each job takes a SparkSession and a directory of Parquet tables and returns a DataFrame. Jobs that write output
also take a `target` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from weirhouse.cards import activation, intake, mart, spend_model
from weirhouse.extracts import installs, payloads
from weirhouse.listening import audience, ingest, live, recommendations, tracks
from weirhouse.monitoring import tables, topics
from weirhouse.order_events import audit, changes, replicas
from weirhouse.quakes import alerts, catalog, landing, loads, regions
from weirhouse.sales import (
    categories,
    checks,
    clients,
    history,
    layers,
    maintenance,
    reports,
    segments,
    totals,
    validated,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        categories.category_leaves,
        categories.category_paths,
        categories.category_sales_rollup,
        checks.check_required_columns,
        checks.check_item_rules,
        checks.check_unique_keys,
        checks.check_foreign_keys,
        checks.check_value_domains,
        checks.order_items_repeated_keys,
        clients.client_upsert,
        clients.client_csv_export,
        clients.client_duplicate_groups,
        history.client_version_history,
        history.snapshot_deleted_keys,
        history.snapshot_column_changes,
        history.order_items_latest_version,
        layers.warehouse_layers_setup,
        maintenance.product_service_time_retype,
        maintenance.orders_clustered_write,
        maintenance.order_items_preview,
        reports.order_item_facts,
        reports.client_monthly_revenue,
        reports.top_products_per_category,
        reports.open_orders_daily,
        reports.products_bought_together,
        reports.order_value_quantiles,
        segments.client_segments,
        totals.product_sales_totals,
        totals.product_sales_incremental,
        totals.product_sales_stream,
        totals.product_totals_compaction,
        validated.sales_upsert_violations,
        installs.table_full_refresh,
        installs.app_installs_incremental_load,
        installs.app_installs_commit_order_load,
        installs.lake_partition_inventory,
        installs.installs_append_with_keys,
        installs.database_append_readback,
        installs.install_hourly_series,
        payloads.api_payload_landing,
        audit.order_status_transitions,
        audit.order_status_daily,
        audit.order_cdc_chain_breaks,
        changes.order_cdc_decode,
        replicas.order_cdc_to_lake,
        replicas.order_cdc_mirror_stream,
        replicas.order_events_as_of,
        replicas.order_status_advance,
        replicas.order_event_delete_newest,
        audience.listener_retention,
        audience.active_listeners_approx,
        ingest.clickstream_to_table,
        ingest.clickstream_file_compaction,
        ingest.clickstream_dedup_stream,
        ingest.clickstream_publish,
        ingest.clickstream_field_quality,
        live.clickstream_hourly_stream,
        live.listening_sessions_stream,
        recommendations.track_recommendations,
        tracks.track_engagement,
        tracks.track_like_attribution,
        tracks.track_listening_time,
        tracks.top_tracks_per_country,
        tracks.heavy_tracks_approx,
        alerts.quake_alert_stream,
        catalog.quake_latest_revisions,
        catalog.quake_aftershock_counts,
        catalog.quake_sequences,
        landing.quake_feed_backfill,
        landing.quake_fetch_outcomes,
        loads.quake_daily_load,
        loads.quake_strong_counts,
        loads.quake_region_enrichment,
        regions.quake_strong_by_region,
        regions.quake_unresolved_places,
        activation.card_activation_stream,
        activation.card_activation_funnel,
        activation.card_first_transactions,
        activation.card_status_at_transaction,
        intake.card_file_inventory,
        intake.card_csv_type_inference,
        intake.card_transactions_typed_load,
        mart.card_mart_backfill,
        mart.card_mart_publish,
        mart.card_mart_monitoring,
        spend_model.card_high_spend_model,
        tables.table_freshness,
        tables.daily_volume_changes,
        tables.json_object_totals,
        topics.topic_offset_audit,
        topics.recent_message_failures,
        topics.message_field_inventory,
        topics.message_lag_quantiles,
    )
}
