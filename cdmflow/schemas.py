"""Schemas of the vocabulary and of the 32 OMOP CDM 5.4 research tables.

Columns are declared as ``name type`` with a trailing ``!`` for NOT NULL.
Parquet reads every column back as nullable, so required columns are kept
here and checked by the quality suite.  Concept ids are 64-bit throughout,
since vocabulary ids are not bounded by 32 bits.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        required = typ.endswith("!")
        fields.append(T.StructField(name, _TYPES[typ.rstrip("!")], not required))
    return T.StructType(fields)


VOCABULARY_SPEC = {
    "concept": "concept_id long!, concept_name string!, domain_id string!, vocabulary_id string!, "
    "concept_class_id string!, standard_concept string, concept_code string!, valid_start_date date!, "
    "valid_end_date date!, invalid_reason string",
    "concept_relationship": "concept_id_1 long!, concept_id_2 long!, relationship_id string!, "
    "valid_start_date date!, valid_end_date date!, invalid_reason string",
    "concept_ancestor": "ancestor_concept_id long!, descendant_concept_id long!, "
    "min_levels_of_separation int!, max_levels_of_separation int!",
    "vocabulary": "vocabulary_id string!, vocabulary_name string!, vocabulary_reference string, "
    "vocabulary_version string, vocabulary_concept_id long",
}
VOCABULARY = {k: _schema(v) for k, v in VOCABULARY_SPEC.items()}

# Tables that a full vocabulary release has beside those.
RELEASE_SPEC = {
    "domain": "domain_id string!, domain_name string!, domain_concept_id long!",
    "concept_class": "concept_class_id string!, concept_class_name string!, concept_class_concept_id long!",
    "relationship": "relationship_id string!, relationship_name string!, is_hierarchical string!, "
    "defines_ancestry string!, reverse_relationship_id string!, relationship_concept_id long!",
    "concept_synonym": "concept_id long!, concept_synonym_name string!, language_concept_id long!",
}
RELEASE = VOCABULARY | {k: _schema(v) for k, v in RELEASE_SPEC.items()}

# Merge keys of an insert-only vocabulary top-up.
VOCABULARY_KEYS = {
    "concept": ["concept_id"],
    "concept_relationship": ["concept_id_1", "concept_id_2", "relationship_id"],
    "concept_ancestor": ["ancestor_concept_id", "descendant_concept_id"],
    "vocabulary": ["vocabulary_id"],
}

CDM_SPEC = {
    "person": "person_id long!, gender_concept_id long!, year_of_birth int!, month_of_birth int, "
    "day_of_birth int, birth_datetime timestamp_ntz, race_concept_id long!, ethnicity_concept_id long!, "
    "location_id long, provider_id long, care_site_id long, person_source_value string, "
    "gender_source_value string, gender_source_concept_id long, race_source_value string, "
    "race_source_concept_id long, ethnicity_source_value string, ethnicity_source_concept_id long",
    "visit_occurrence": "visit_occurrence_id long!, person_id long!, visit_concept_id long!, "
    "visit_start_date date!, visit_start_datetime timestamp_ntz, visit_end_date date!, "
    "visit_end_datetime timestamp_ntz, visit_type_concept_id long!, provider_id long, care_site_id long, "
    "visit_source_value string, visit_source_concept_id long, admitted_from_concept_id long, "
    "admitted_from_source_value string, discharged_to_concept_id long, discharged_to_source_value string, "
    "preceding_visit_occurrence_id long",
    "condition_occurrence": "condition_occurrence_id long!, person_id long!, condition_concept_id long!, "
    "condition_start_date date!, condition_start_datetime timestamp_ntz, condition_end_date date, "
    "condition_end_datetime timestamp_ntz, condition_type_concept_id long!, condition_status_concept_id long, "
    "stop_reason string, provider_id long, visit_occurrence_id long, visit_detail_id long, "
    "condition_source_value string, condition_source_concept_id long, condition_status_source_value string",
    "observation": "observation_id long!, person_id long!, observation_concept_id long!, observation_date date!, "
    "observation_datetime timestamp_ntz, observation_type_concept_id long!, value_as_number double, "
    "value_as_string string, value_as_concept_id long, qualifier_concept_id long, unit_concept_id long, "
    "provider_id long, visit_occurrence_id long, visit_detail_id long, observation_source_value string, "
    "observation_source_concept_id long, unit_source_value string, qualifier_source_value string, "
    "value_source_value string, observation_event_id long, obs_event_field_concept_id long",
    "measurement": "measurement_id long!, person_id long!, measurement_concept_id long!, measurement_date date!, "
    "measurement_datetime timestamp_ntz, measurement_time string, measurement_type_concept_id long!, "
    "operator_concept_id long, value_as_number double, value_as_concept_id long, unit_concept_id long, "
    "range_low double, range_high double, provider_id long, visit_occurrence_id long, visit_detail_id long, "
    "measurement_source_value string, measurement_source_concept_id long, unit_source_value string, "
    "unit_source_concept_id long, value_source_value string, measurement_event_id long, "
    "meas_event_field_concept_id long",
    "drug_exposure": "drug_exposure_id long!, person_id long!, drug_concept_id long!, "
    "drug_exposure_start_date date!, drug_exposure_start_datetime timestamp_ntz, drug_exposure_end_date date!, "
    "drug_exposure_end_datetime timestamp_ntz, verbatim_end_date date, drug_type_concept_id long!, "
    "stop_reason string, refills int, quantity double, days_supply int, sig string, route_concept_id long, "
    "lot_number string, provider_id long, visit_occurrence_id long, visit_detail_id long, "
    "drug_source_value string, drug_source_concept_id long, route_source_value string, "
    "dose_unit_source_value string",
    "procedure_occurrence": "procedure_occurrence_id long!, person_id long!, procedure_concept_id long!, "
    "procedure_date date!, procedure_datetime timestamp_ntz, procedure_end_date date, "
    "procedure_end_datetime timestamp_ntz, procedure_type_concept_id long!, modifier_concept_id long, "
    "quantity int, provider_id long, visit_occurrence_id long, visit_detail_id long, "
    "procedure_source_value string, procedure_source_concept_id long, modifier_source_value string",
    "device_exposure": "device_exposure_id long!, person_id long!, device_concept_id long!, "
    "device_exposure_start_date date!, device_exposure_start_datetime timestamp_ntz, "
    "device_exposure_end_date date, device_exposure_end_datetime timestamp_ntz, device_type_concept_id long!, "
    "unique_device_id string, production_id string, quantity int, provider_id long, "
    "visit_occurrence_id long, visit_detail_id long, device_source_value string, "
    "device_source_concept_id long, unit_concept_id long, unit_source_value string, unit_source_concept_id long",
    "location": "location_id long!, address_1 string, address_2 string, city string, state string, zip string, "
    "county string, location_source_value string, country_concept_id long, country_source_value string, "
    "latitude double, longitude double",
    "care_site": "care_site_id long!, care_site_name string, place_of_service_concept_id long, location_id long, "
    "care_site_source_value string, place_of_service_source_value string",
    "provider": "provider_id long!, provider_name string, npi string, dea string, specialty_concept_id long, "
    "care_site_id long, year_of_birth int, gender_concept_id long, provider_source_value string, "
    "specialty_source_value string, specialty_source_concept_id long, gender_source_value string, "
    "gender_source_concept_id long",
    "observation_period": "observation_period_id long!, person_id long!, observation_period_start_date date!, "
    "observation_period_end_date date!, period_type_concept_id long!",
    "drug_era": "drug_era_id long!, person_id long!, drug_concept_id long!, drug_era_start_date date!, "
    "drug_era_end_date date!, drug_exposure_count int, gap_days int",
    "condition_era": "condition_era_id long!, person_id long!, condition_concept_id long!, "
    "condition_era_start_date date!, condition_era_end_date date!, condition_occurrence_count int",
    "cohort": "cohort_definition_id long!, subject_id long!, cohort_start_date date!, cohort_end_date date!",
    "cdm_source": "cdm_source_name string!, cdm_source_abbreviation string!, cdm_holder string!, "
    "source_description string, source_documentation_reference string, cdm_etl_reference string, "
    "source_release_date date!, cdm_release_date date!, cdm_version string, cdm_version_concept_id long!, "
    "vocabulary_version string!",
    "_etl_provenance": "cdm_table string!, cdm_pk long!, source_file string!, source_resource string!, "
    "source_id string!, loaded_at timestamp_ntz",
    # Tables no mapper feeds; they exist, empty, with their standard columns.
    "death": "person_id long!, death_date date!, death_datetime timestamp_ntz, death_type_concept_id long, "
    "cause_concept_id long, cause_source_value string, cause_source_concept_id long",
    "visit_detail": "visit_detail_id long!, person_id long!, visit_detail_concept_id long!, "
    "visit_detail_start_date date!, visit_detail_start_datetime timestamp_ntz, visit_detail_end_date date!, "
    "visit_detail_end_datetime timestamp_ntz, visit_detail_type_concept_id long!, provider_id long, "
    "care_site_id long, visit_detail_source_value string, visit_detail_source_concept_id long, "
    "admitted_from_concept_id long, admitted_from_source_value string, discharged_to_source_value string, "
    "discharged_to_concept_id long, preceding_visit_detail_id long, parent_visit_detail_id long, "
    "visit_occurrence_id long!",
    "note": "note_id long!, person_id long!, note_date date!, note_datetime timestamp_ntz, "
    "note_type_concept_id long!, note_class_concept_id long!, note_title string, note_text string!, "
    "encoding_concept_id long!, language_concept_id long!, provider_id long, visit_occurrence_id long, "
    "visit_detail_id long, note_source_value string, note_event_id long, note_event_field_concept_id long",
    "note_nlp": "note_nlp_id long!, note_id long!, section_concept_id long, snippet string, offset string, "
    "lexical_variant string!, note_nlp_concept_id long, note_nlp_source_concept_id long, nlp_system string, "
    "nlp_date date!, nlp_datetime timestamp_ntz, term_exists string, term_temporal string, term_modifiers string",
    "specimen": "specimen_id long!, person_id long!, specimen_concept_id long!, specimen_type_concept_id long!, "
    "specimen_date date!, specimen_datetime timestamp_ntz, quantity double, unit_concept_id long, "
    "anatomic_site_concept_id long, disease_status_concept_id long, specimen_source_id string, "
    "specimen_source_value string, unit_source_value string, anatomic_site_source_value string, "
    "disease_status_source_value string",
    "fact_relationship": "domain_concept_id_1 long!, fact_id_1 long!, domain_concept_id_2 long!, "
    "fact_id_2 long!, relationship_concept_id long!",
    "payer_plan_period": "payer_plan_period_id long!, person_id long!, payer_plan_period_start_date date!, "
    "payer_plan_period_end_date date!, payer_concept_id long, payer_source_value string, "
    "payer_source_concept_id long, plan_concept_id long, plan_source_value string, plan_source_concept_id long, "
    "sponsor_concept_id long, sponsor_source_value string, sponsor_source_concept_id long, "
    "family_source_value string, stop_reason_concept_id long, stop_reason_source_value string, "
    "stop_reason_source_concept_id long",
    "cost": "cost_id long!, cost_event_id long!, cost_domain_id string!, cost_type_concept_id long!, "
    "currency_concept_id long, total_charge double, total_cost double, total_paid double, paid_by_payer double, "
    "paid_by_patient double, paid_patient_copay double, paid_patient_coinsurance double, "
    "paid_patient_deductible double, paid_by_primary double, paid_ingredient_cost double, "
    "paid_dispensing_fee double, payer_plan_period_id long, amount_allowed double, "
    "revenue_code_concept_id long, revenue_code_source_value string, drg_concept_id long, drg_source_value string",
    "dose_era": "dose_era_id long!, person_id long!, drug_concept_id long!, unit_concept_id long!, "
    "dose_value double!, dose_era_start_date date!, dose_era_end_date date!",
    "episode": "episode_id long!, person_id long!, episode_concept_id long!, episode_start_date date!, "
    "episode_start_datetime timestamp_ntz, episode_end_date date, episode_end_datetime timestamp_ntz, "
    "episode_parent_id long, episode_number int, episode_object_concept_id long!, "
    "episode_type_concept_id long!, episode_source_value string, episode_source_concept_id long",
    "episode_event": "episode_id long!, event_id long!, episode_event_field_concept_id long!",
    "metadata": "metadata_id long!, metadata_concept_id long!, metadata_type_concept_id long!, name string!, "
    "value_as_string string, value_as_concept_id long, value_as_number double, metadata_date date, "
    "metadata_datetime timestamp_ntz",
    "source_to_concept_map": "source_code string!, source_concept_id long!, source_vocabulary_id string!, "
    "source_code_description string, target_concept_id long!, target_vocabulary_id string!, "
    "valid_start_date date!, valid_end_date date!, invalid_reason string",
    "cohort_definition": "cohort_definition_id long!, cohort_definition_name string!, "
    "cohort_definition_description string, definition_type_concept_id long!, cohort_definition_syntax string, "
    "subject_concept_id long!, cohort_initiation_date date",
    "drug_strength": "drug_concept_id long!, ingredient_concept_id long!, amount_value double, "
    "amount_unit_concept_id long, numerator_value double, numerator_unit_concept_id long, "
    "denominator_value double, denominator_unit_concept_id long, box_size int, valid_start_date date!, "
    "valid_end_date date!, invalid_reason string",
}
CDM = {k: _schema(v) for k, v in CDM_SPEC.items()}

# Tables that no mapper feeds: created empty.
EMPTY_TABLES = [
    "death", "visit_detail", "note", "note_nlp", "specimen", "fact_relationship", "payer_plan_period",
    "cost", "dose_era", "episode", "episode_event", "metadata", "source_to_concept_map",
    "cohort_definition", "drug_strength",
]


def required_columns(table: str) -> list[str]:
    return [f.name for f in CDM[table].fields if not f.nullable]
