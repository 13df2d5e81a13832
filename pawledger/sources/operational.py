"""SQL queries that map the shelter management software's operational tables to the reporting tables.

That database stores animal details, the two outcome registers and each lookup list in separate tables.
Pass ``OPERATIONAL_SELECTS`` as ``Database.selects`` to extract from it directly.
"""

from __future__ import annotations

from pawledger.vocabulary import SURGERIES

# Lookup tables by code kind, as (table, ID column, label column).
LOOKUP_TABLES = {
    "species": ("refSpecies", "SpeciesID", "Species"),
    "condition": ("refCondition", "ConditionID", "Condition"),
    "stage": ("refAnimalStage", "StageID", "Stage"),
    "site": ("Site", "SiteID", "SiteName"),
    "operation_status": ("refOperationStatus", "OperationStatusID", "OperationStatus"),
}
CODE_KINDS = (*LOOKUP_TABLES, "surgery", "treatment", "person")
NULL_NAME_SQL = "CAST(NULL AS VARCHAR(1))"


def _code_id_sql(kind: str, column: str) -> str:
    """Build the SQL for a unique code ID. Every lookup's IDs start at 1, so the last digit encodes the kind."""
    return f"CAST({column} AS BIGINT) * 10 + {CODE_KINDS.index(kind)}"


def _codes(
    kind: str,
    relation: str,
    id_column: str,
    label_sql: str,
    first_name_sql: str = NULL_NAME_SQL,
    last_name_sql: str = NULL_NAME_SQL,
) -> str:
    return (
        f"SELECT {_code_id_sql(kind, id_column)} AS code_id, CAST('{kind}' AS VARCHAR(20)) AS kind, {label_sql} AS label, "
        f"{first_name_sql} AS name_first, {last_name_sql} AS name_last FROM {relation}"
    )


def _code_table_sql() -> str:
    surgery_values = ", ".join(
        f"({surgery_id}, CAST('{name}' AS VARCHAR(50)))"
        for surgery_id, name in enumerate(SURGERIES, start=1)
    )
    # The database has no treatment lookup table, so label each ID in use with one of its recorded medication names.
    treatments_sql = (
        "SELECT TreatmentID, MIN(Medication) AS Medication FROM ExamTreatment "
        "WHERE TreatmentID IS NOT NULL GROUP BY TreatmentID"
    )
    return " UNION ALL ".join(
        [
            *(_codes(kind, *lookup) for kind, lookup in LOOKUP_TABLES.items()),
            _codes(
                "surgery",
                f"(VALUES {surgery_values}) AS listed (n, surgery)",
                "n",
                "surgery",
            ),
            _codes(
                "treatment",
                f"({treatments_sql}) AS used",
                "TreatmentID",
                "COALESCE(Medication, 'Unnamed')",
            ),
            _codes(
                "person",
                "Person",
                "PersonID",
                "CAST('Staff' AS VARCHAR(20))",
                "NameFirst",
                "NameLast",
            ),
        ]
    )


OPERATIONAL_SELECTS = {
    "animal": f"""
        SELECT a.AnimalID AS animal_id, a.Name AS name, {_code_id_sql("species", "a.SpeciesID")} AS species_id,
               a.Sex AS sex, d.DateOfBirth AS date_of_birth
        FROM Animal a JOIN AnimalDetails d ON d.AnimalID = a.AnimalID""",
    "txn_visit": """
        SELECT InPrimaryKey AS in_primary_key, AnimalID AS animal_id, IntakeType AS intake_type,
               IntakeSubType AS intake_sub_type, IntakeSubTypeID AS intake_sub_type_id,
               tin_DateCreated AS tin_date_created, tOut_DateCreated AS tout_date_created,
               OutComeType AS outcome_type
        FROM txnVisit""",
    "intake_status_history": f"""
        SELECT OperationRecordID AS operation_record_id, {_code_id_sql("operation_status", "StatusID")} AS status_id,
               StatusDateTime AS status_date_time
        FROM IntakeStatusHistory""",
    "outcome_record": """
        SELECT AnimalID AS animal_id, CAST('Adoption' AS VARCHAR(20)) AS record_type, ReleaseDate AS record_time
        FROM Adoption
        UNION ALL
        SELECT AnimalID AS animal_id, CAST('Euthanasia' AS VARCHAR(20)) AS record_type, DateCreated AS record_time
        FROM Euthanasia""",
    "exam_condition": f"""
        SELECT ExamConditionID AS exam_condition_id, ExamID AS exam_id, AnimalID AS animal_id,
               {_code_id_sql("condition", "ConditionID")} AS condition_id, DateCreated AS date_created,
               DateTimeDiagnosed AS date_time_diagnosed
        FROM ExamCondition""",
    "exam_treatment": f"""
        SELECT ExamTreatmentID AS exam_treatment_id, ExamID AS exam_id, AnimalID AS animal_id,
               {_code_id_sql("site", "SiteID")} AS site_id, {_code_id_sql("treatment", "TreatmentID")} AS treatment_id,
               Medication AS medication, StatusDateTime AS status_date_time, DateCreated AS date_created,
               {_code_id_sql("person", "PerformedBy")} AS performed_by, {_code_id_sql("person", "AssistantID")} AS assistant_id
        FROM ExamTreatment""",
    "history_status": f"""
        SELECT AnimalID AS animal_id, OperationPrimaryID AS operation_primary_id,
               {_code_id_sql("stage", "StageID")} AS stage_id, Status AS status, LastUpdated AS last_updated
        FROM HistoryStatus""",
    "history_location": """
        SELECT AnimalID AS animal_id, LocationID AS location_id, LastUpdated AS last_updated
        FROM HistoryLocation""",
    "ref_locations": "SELECT LocationID AS location_id, Location AS location FROM refLocations",
    "ref_code": _code_table_sql(),
}
