"""Declared schemas of the exported telemetry tables.

Tables are always read with these schemas, never inferred.  Columns absent
from an older export are read as NULL.
"""

SCHEMAS = {
    "fleet_servers": (
        "instance_id BIGINT, server_name STRING, product_version STRING, "
        "trace_paths ARRAY<STRING>, settings ARRAY<STRUCT<name: STRING, value: BIGINT>>, "
        "agent_jobs ARRAY<STRUCT<job_id: STRING, name: STRING>>, "
        "online_cpu_slots INT, cpu_slots_total INT"
    ),
    "db_snapshots": (
        "instance_id BIGINT, captured_at TIMESTAMP_NTZ, database_id INT, name STRING, "
        "source_database_id INT, recovery_model INT, recovery_model_desc STRING, "
        "state_desc STRING, user_access_desc STRING, log_reuse_wait_desc STRING, "
        "page_verify_option_desc STRING, compatibility_level INT, owner_sid STRING, "
        "owner_name STRING, is_distributor BOOLEAN, log_size_mb DOUBLE, "
        "log_used_pct DECIMAL(5,2), log_segment_count INT, active_log_mb DOUBLE, "
        "replica STRUCT<group_name: STRING, replica_server_name: STRING, is_local: BOOLEAN, "
        "is_primary_replica: BOOLEAN, availability_mode_desc: STRING, "
        "failover_mode_desc: STRING, synchronization_state_desc: STRING, "
        "synchronization_health_desc: STRING, database_state_desc: STRING, "
        "suspend_reason_desc: STRING, last_commit_time: TIMESTAMP_NTZ, "
        "secondary_lag_seconds: BIGINT, log_send_queue_size: BIGINT, redo_queue_size: BIGINT>"
    ),
    "file_snapshots": (
        "instance_id BIGINT, captured_at TIMESTAMP_NTZ, database_id INT, file_id INT, "
        "logical_name STRING, physical_name STRING, type_desc STRING, state_desc STRING, "
        "filegroup_name STRING, size_pages BIGINT, used_pages BIGINT, max_size BIGINT, "
        "growth BIGINT, is_percent_growth BOOLEAN, num_of_reads BIGINT, num_of_writes BIGINT, "
        "num_of_bytes_read BIGINT, num_of_bytes_written BIGINT, io_stall_read_ms BIGINT, "
        "io_stall_write_ms BIGINT, io_stall BIGINT, volume_mount_point STRING, "
        "volume_total_bytes BIGINT, volume_available_bytes BIGINT, "
        "unallocated_extent_page_count BIGINT, user_object_reserved_page_count BIGINT, "
        "internal_object_reserved_page_count BIGINT, mixed_extent_page_count BIGINT"
    ),
    "backup_history": (
        "backup_set_id BIGINT, instance_id BIGINT, database_name STRING, user_name STRING, "
        "type STRING, recovery_model STRING, backup_start_date TIMESTAMP_NTZ, "
        "backup_finish_date TIMESTAMP_NTZ, backup_size DECIMAL(20,0), "
        "compressed_backup_size DECIMAL(20,0), is_copy_only BOOLEAN, "
        "has_backup_checksums BOOLEAN, first_lsn DECIMAL(25,0), last_lsn DECIMAL(25,0), "
        "checkpoint_lsn DECIMAL(25,0), database_backup_lsn DECIMAL(25,0), "
        "differential_base_lsn DECIMAL(25,0), media_set_id BIGINT, devices ARRAY<STRING>, "
        "restores ARRAY<STRUCT<restore_date: TIMESTAMP_NTZ, "
        "destination_database_name: STRING, restore_type: STRING>>"
    ),
    "size_audit": (
        "audit_id BIGINT, instance_id BIGINT, database_name STRING, file_logical_name STRING, "
        "physical_name STRING, file_type STRING, log_date_time TIMESTAMP_NTZ, file_size_kb BIGINT"
    ),
    "log_records": (
        "instance_id BIGINT, database_id INT, backup_set_id BIGINT, current_lsn STRING, "
        "previous_lsn STRING, operation STRING, context STRING, transaction_id STRING, "
        "log_record_length INT, alloc_unit_id BIGINT, alloc_unit_name STRING, page_id STRING, "
        "spid INT, xact_id BIGINT, begin_time STRING, end_time STRING, "
        "transaction_name STRING, transaction_sid STRING, number_of_locks INT, "
        "lock_information STRING, description STRING"
    ),
    "wait_samples": (
        "instance_id BIGINT, captured_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "session_id SMALLINT, request_start_time TIMESTAMP_NTZ, exec_context_id INT, "
        "wait_type STRING, wait_duration_ms BIGINT, waiting_task_address STRING, "
        "blocking_task_address STRING, blocking_session_id SMALLINT, resource_description STRING"
    ),
    "profile_samples": (
        "instance_id BIGINT, captured_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "session_id SMALLINT, request_start_time TIMESTAMP_NTZ, database_id INT, node_id INT, "
        "thread_id INT, physical_operator_name STRING, object_id INT, index_id INT, "
        "row_count BIGINT, estimate_row_count BIGINT, elapsed_time_ms BIGINT, "
        "cpu_time_ms BIGINT, logical_read_count BIGINT, scan_count BIGINT, "
        "rewind_count BIGINT, rebind_count BIGINT, first_active_time BIGINT, "
        "last_active_time BIGINT"
    ),
    "trace_events": (
        "instance_id BIGINT, trace_file STRING, event_class INT, database_id INT, "
        "database_name STRING, file_name STRING, start_time TIMESTAMP_NTZ, "
        "end_time TIMESTAMP_NTZ, duration BIGINT, spid INT, client_process_id INT, "
        "application_name STRING, login_name STRING, session_login_name STRING, "
        "nt_domain_name STRING, host_name STRING"
    ),
    "counter_samples": (
        "instance_id BIGINT, captured_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "object_name STRING, counter_name STRING, instance_name STRING, value DOUBLE"
    ),
    "index_catalog": (
        "instance_id BIGINT, database_id INT, schema_name STRING, object_id INT, "
        "table_name STRING, index_id INT, index_name STRING, type_desc STRING, "
        "is_unique BOOLEAN, is_unique_constraint BOOLEAN, is_primary_key BOOLEAN, "
        "filter_definition STRING, data_space_name STRING, index_column_id INT, "
        "column_id INT, column_name STRING, key_ordinal INT, is_included_column BOOLEAN, "
        "user_seeks BIGINT, user_scans BIGINT, user_lookups BIGINT, user_updates BIGINT, "
        "last_user_seek TIMESTAMP_NTZ, last_user_scan TIMESTAMP_NTZ, "
        "last_user_lookup TIMESTAMP_NTZ"
    ),
    "session_snapshots": (
        "instance_id BIGINT, captured_at TIMESTAMP_NTZ, session_id SMALLINT, "
        "login_time TIMESTAMP_NTZ, login_name STRING, host_name STRING, program_name STRING, "
        "client_interface_name STRING, status STRING, database_id INT, "
        "client_net_address STRING, is_user_process BOOLEAN, input_buffer STRING, "
        "request STRUCT<request_id: INT, start_time: TIMESTAMP_NTZ, status: STRING, "
        "command: STRING, database_id: INT, blocking_session_id: SMALLINT, wait_type: STRING, "
        "wait_time: BIGINT, last_wait_type: STRING, wait_resource: STRING, "
        "percent_complete: DOUBLE, estimated_completion_time: BIGINT, cpu_time: BIGINT, "
        "total_elapsed_time: BIGINT, reads: BIGINT, writes: BIGINT, logical_reads: BIGINT, "
        "row_count: BIGINT, granted_query_memory: BIGINT, open_transaction_count: INT, "
        "statement_start_offset: INT, statement_end_offset: INT, transaction_id: BIGINT, "
        "plan_handle: STRING, sql_text: STRING>, "
        "transactions ARRAY<STRUCT<transaction_id: BIGINT, name: STRING, "
        "transaction_begin_time: TIMESTAMP_NTZ, transaction_type: INT, "
        "transaction_state: INT, dtc_state: INT, database_id: INT, "
        "database_transaction_type: INT, database_transaction_state: INT, "
        "log_record_count: BIGINT, log_bytes_used: BIGINT, log_bytes_reserved: BIGINT>>"
    ),
    "backup_files": (
        "backup_set_id BIGINT, instance_id BIGINT, file_id INT, logical_name STRING, physical_name STRING, "
        "file_type STRING, file_group_name STRING, file_size BIGINT, is_lost BOOLEAN"
    ),
    "suspect_pages": (
        "instance_id BIGINT, database_id INT, file_id INT, page_id BIGINT, event_type INT, "
        "error_count INT, last_update_date TIMESTAMP_NTZ"
    ),
    "function_properties": (
        "instance_id BIGINT, database_id INT, object_id INT, name STRING, is_deterministic BOOLEAN, "
        "is_precise BOOLEAN, is_system_verified BOOLEAN, user_data_access BOOLEAN, system_data_access BOOLEAN"
    ),
}


def schema_of(table: str) -> str:
    """DDL schema string of an exported table."""
    try:
        return SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; known: {sorted(SCHEMAS)}") from None
