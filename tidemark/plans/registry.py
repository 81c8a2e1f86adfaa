"""Names of the jobs, for the command line and for tests."""

from __future__ import annotations

from tidemark.plans import (
    approx,
    audits,
    changes,
    cleaning,
    clusters,
    discovery,
    snapshots,
    store_history,
    summaries,
    survival,
    sync,
)
from tidemark.streaming import alerts
from tidemark.streaming import changes as change_streams
from tidemark.streaming import ingest, matching, polling

JOBS = {
    # cleaning
    "clean_customer_accounts": cleaning.clean_customer_accounts,
    "recode_legacy_type": cleaning.recode_legacy_type,
    "normalize_state": cleaning.normalize_state,
    "derive_created_year": cleaning.derive_created_year,
    "full_name_keep": cleaning.full_name_keep,
    "fill_unknown_customers": cleaning.fill_unknown_customers,
    "derive_account_numbers": cleaning.derive_account_numbers,
    "drop_blank_account_rows": cleaning.drop_blank_account_rows,
    "drop_incomplete_accounts": cleaning.drop_incomplete_accounts,
    "customer_account_join": cleaning.customer_account_join,
    "orphan_accounts": cleaning.orphan_accounts,
    "account_rows_with_nulls": cleaning.account_rows_with_nulls,
    "customer_rows_with_nulls": cleaning.customer_rows_with_nulls,
    "column_inclusions": discovery.column_inclusions,
    "keys_and_dependencies": discovery.keys_and_dependencies,
    # sync
    "stage_clean_rows": sync.stage_clean_rows,
    "missing_live_accounts": sync.missing_live_accounts,
    "soft_delete_missing": sync.soft_delete_missing,
    "upsert_snapshot_rows": sync.upsert_snapshot_rows,
    "sync_snapshot_into_store": sync.sync_snapshot_into_store,
    "store_change_feed": sync.store_change_feed,
    "snapshot_change_feed": sync.snapshot_change_feed,
    "derived_key_collisions": sync.derived_key_collisions,
    "replay_snapshot_history": sync.replay_snapshot_history,
    "sync_outcome_counts": sync.sync_outcome_counts,
    "year_change_ghosts": sync.year_change_ghosts,
    "customer_account_summary": sync.customer_account_summary,
    "live_accounts_rollup": sync.live_accounts_rollup,
    # change records
    "late_change_records": changes.late_change_records,
    "change_chain_gaps": changes.change_chain_gaps,
    "late_change_impact": changes.late_change_impact,
    "change_table_materialize": changes.change_table_materialize,
    "approx_change_lag_quantiles": changes.approx_change_lag_quantiles,
    "change_batches": change_streams.change_batches,
    "change_counts_per_batch": change_streams.change_counts_per_batch,
    "change_digest": change_streams.change_digest,
    "daily_change_digest": change_streams.daily_change_digest,
    "dedup_redelivered_changes": change_streams.dedup_redelivered_changes,
    "watermarked_change_counts": change_streams.watermarked_change_counts,
    "polled_change_digests": polling.polled_change_digests,
    "match_changes_to_snapshots": matching.match_changes_to_snapshots,
    # snapshot analytics
    "account_lifecycle": snapshots.account_lifecycle,
    "customer_attribute_history": snapshots.customer_attribute_history,
    "state_migration_matrix": snapshots.state_migration_matrix,
    "snapshot_diff_counts": snapshots.snapshot_diff_counts,
    "quarantine_bad_accounts": snapshots.quarantine_bad_accounts,
    "conflicting_customer_rows": snapshots.conflicting_customer_rows,
    "shared_account_numbers": snapshots.shared_account_numbers,
    "top_customers_by_accounts": snapshots.top_customers_by_accounts,
    "account_age_histogram": snapshots.account_age_histogram,
    "exact_duplicate_lines": snapshots.exact_duplicate_lines,
    "customer_entity_clusters": snapshots.customer_entity_clusters,
    "account_type_transitions": snapshots.account_type_transitions,
    "customer_master_records": snapshots.customer_master_records,
    # approximate statistics
    "snapshot_range_profile": summaries.snapshot_range_profile,
    "approx_customers_by_state": approx.approx_customers_by_state,
    "heavy_hitter_owners": approx.heavy_hitter_owners,
    "sampled_null_percent": approx.sampled_null_percent,
    # cluster status events
    "cluster_lifecycle_durations": clusters.cluster_lifecycle_durations,
    "clusters_left_waiting": clusters.clusters_left_waiting,
    "cluster_failures_daily": clusters.cluster_failures_daily,
    "cluster_idle_time_daily": clusters.cluster_idle_time_daily,
    "cluster_state_alerts": alerts.cluster_state_alerts,
    "snapshot_ingest_stream": ingest.snapshot_ingest_stream,
    # audits
    "snapshot_sync_digest": audits.snapshot_sync_digest,
    "store_integrity_report": audits.store_integrity_report,
    "reconcile_store_with_changes": audits.reconcile_store_with_changes,
    "account_survival": survival.account_survival,
    "account_store_history": store_history.account_store_history,
    "changes_with_known_account": store_history.changes_with_known_account,
    "retract_snapshot_from_store": store_history.retract_snapshot_from_store,
    "purge_expired_accounts": store_history.purge_expired_accounts,
}
