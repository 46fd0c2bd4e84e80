"""Schemas and key columns for the input tables.

Artifact, file and audit ids are only unique within a workspace, so their keys include its id.
"""

WORKSPACE = "workspace_id"
ARTIFACT_KEY = [WORKSPACE, "artifact_id"]
FILE_KEY = [WORKSPACE, "file_id"]
PRODUCTION_KEY = [WORKSPACE, "production_id"]
REPORT_KEY = [WORKSPACE, "report_id"]
LEDGER_KEY = [WORKSPACE, "billing_month"]
AUDIT_KEY = [WORKSPACE, "audit_id"]
WORKSPACE_USER_KEY = [WORKSPACE, "user_id"]

SCHEMAS = {
    "workspace_directory": """
        workspace_id long, workspace_name string, client_number string, client_name string,
        matter_number string, matter_name string, status string, created_on timestamp_ntz,
        created_by string, keywords string, notes string, db_location string,
        applications array<struct<app: string, installed: boolean>>, group_ids array<long>
    """,
    "billing_registry": """
        workspace_id long, workspace_name string, client_number string, client_name string,
        matter_number string, matter_name string, status string, created_on timestamp_ntz,
        deleted_on date, close_request string
    """,
    "billing_ledger": """
        workspace_id long, billing_month date, hosted_gb decimal(10,2),
        published_gb decimal(10,2), archive_gb decimal(10,2), user_count long, user_list string,
        translation_units long, page_count long, deleted_on date
    """,
    "storage_stats": """
        workspace_id long, ts timestamp_ntz, date_key long, cold_state long, billable_bytes long,
        is_repository boolean, linked_bytes long, loaded_at timestamp_ntz
    """,
    "platform_users": """
        user_id long, first_name string, last_name string, email string, enabled boolean,
        memberships array<struct<group_id: long, group_name: string>>
    """,
    "catalog_objects": """
        object_id long, kind string, ref_number string, object_name string, workspace_id long,
        created_by string, created_on timestamp_ntz, team string, analyst string,
        status_code_id long, object_type string, code_type string
    """,
    "case_artifacts": """
        workspace_id long, artifact_id long, kind string, artifact_name string, parent_id long,
        created_on timestamp_ntz, published_bytes long, translated_text string,
        column_name string, category_id long, object_type_id long
    """,
    "case_documents": """
        workspace_id long, artifact_id long, control_number string, family_group string,
        begin_bates string, end_bates string, begin_attach string, end_attach string,
        parent_bates string, child_bates string, sent_at timestamp_ntz, received_at timestamp_ntz,
        modified_at timestamp_ntz, created_at timestamp_ntz, primary_at timestamp_ntz,
        sort_at timestamp_ntz, image_count long, processing_file_id long, choice_ids array<long>,
        custodians array<struct<full_name: string, admin_tag: string>>
    """,
    "case_files": """
        workspace_id long, file_id long, guid string, doc_id long, file_name string,
        file_type long, file_location string, size_bytes long, details string
    """,
    "production_files": """
        workspace_id long, production_id long, file_id long, doc_id long, bates string
    """,
    "term_links": "workspace_id long, report_id long, doc_id long, term_id long",
    "audit_records": """
        workspace_id long, audit_id long, artifact_id long, user_id long, action_code long,
        ts timestamp_ntz, details string, loaded_at timestamp_ntz
    """,
}
