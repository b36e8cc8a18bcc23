"""DuckDB SQL stating what some jobs return, used to test them.

The input tables are registered as views under their names.  Each constant
is the reference SQL for the job of the same name; ``ORACLE_SQL`` maps job
names to them.  The SQL is written independently of the Spark code, from
the rules in each job's docstring.
"""

# Corpus: parsed NDJSON objects and the resources of parsable .json documents.
_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"
CORPUS_CTE = f"""
WITH nd_lines AS (
  SELECT file_name, line_no, line,
         trim(line, {_WS}) = '' AS blank,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
  FROM fhir_ndjson
),
nd AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS position, line AS j FROM nd_lines WHERE NOT blank AND ok
),
docs AS (
  SELECT file_name, body FROM fhir_bundles WHERE file_name LIKE '%.json' AND json_valid(body)
),
bundle_docs AS (
  SELECT * FROM docs WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.resourceType') = 'VARCHAR'
     AND json_extract_string(body, '$.resourceType') = 'Bundle'
),
entries AS (
  SELECT b.file_name, CAST(e.key AS INTEGER) AS position, json_extract(e.value, '$.resource') AS j
  FROM bundle_docs b, json_each(CASE WHEN json_type(b.body, '$.entry') = 'ARRAY' THEN json_extract(b.body, '$.entry') ELSE '[]' END) e
  WHERE json_type(e.value, '$.resource') = 'OBJECT'
),
singles AS (
  SELECT file_name, 0 AS position, body AS j FROM docs WHERE file_name NOT IN (SELECT file_name FROM bundle_docs)
),
corpus_raw AS (
  SELECT * FROM nd UNION ALL SELECT * FROM entries UNION ALL SELECT * FROM singles
),
corpus AS (
  SELECT file_name, position, j,
         CASE WHEN json_type(j, '$.resourceType') = 'VARCHAR' THEN json_extract_string(j, '$.resourceType') END AS resource_type,
         CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS resource_id
  FROM corpus_raw
)
"""

# Deduplicated corpus: least (file_name, position) per (type, id); id-less rows all stay.
DEDUP_CTE = CORPUS_CTE + """,
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id ORDER BY file_name, position) AS rn
    FROM corpus WHERE resource_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT *, 1 AS rn FROM corpus WHERE resource_id IS NULL
)
"""


def _ref_key(expr: str) -> str:
    """SQL of the reference key rule over a JSON reference object expression."""
    raw = f"(CASE WHEN json_type({expr}, '$.reference') = 'VARCHAR' THEN trim(json_extract_string({expr}, '$.reference'), {_WS}) END)"
    unv = f"split_part({raw}, '/_history/', 1)"
    path = f"regexp_replace({unv}, '^https?://[^/]*/?', '')"
    last = f"nullif(string_split({path}, '/')[-1], '')"
    return (
        f"(CASE WHEN {raw} IS NULL OR {raw} = '' OR starts_with({raw}, '#') THEN NULL "
        f"WHEN starts_with({raw}, 'urn:uuid:') THEN nullif(substr({raw}, 10), '') "
        f"WHEN starts_with({raw}, 'urn:oid:') THEN nullif(substr({raw}, 9), '') "
        f"ELSE {last} END)"
    )


REJECTED_INPUTS = CORPUS_CTE + """
SELECT file_name, line_no, 'malformed_line' AS reason FROM nd_lines WHERE NOT blank AND NOT ok
UNION ALL
SELECT file_name, CAST(NULL AS BIGINT), 'malformed_file' FROM fhir_bundles
WHERE file_name LIKE '%.json' AND NOT json_valid(body)
"""

READ_NDJSON = CORPUS_CTE + """
SELECT file_name, line_no,
       CASE WHEN json_type(line, '$.resourceType') = 'VARCHAR' THEN json_extract_string(line, '$.resourceType') END AS resource_type,
       CASE WHEN json_type(line, '$.id') = 'VARCHAR' THEN json_extract_string(line, '$.id') END AS resource_id,
       line AS json
FROM nd_lines WHERE NOT blank AND ok
"""

RESOURCE_CENSUS = CORPUS_CTE + """
SELECT resource_type, count(*) AS resources, count(DISTINCT resource_id) AS distinct_ids,
       count(DISTINCT file_name) AS files,
       coalesce(resource_type IN ('Patient','Encounter','Condition','Observation','Procedure','MedicationRequest',
         'MedicationAdministration','Immunization','AllergyIntolerance','Device','Practitioner','Organization'), false) AS mapped
FROM corpus GROUP BY resource_type
"""

DEDUPE_ENTITIES = CORPUS_CTE + """
SELECT resource_type, resource_id, file_name, position, copies FROM (
  SELECT resource_type, resource_id, file_name, position,
         row_number() OVER (PARTITION BY resource_type, resource_id ORDER BY file_name, position) AS rn,
         count(*) OVER (PARTITION BY resource_type, resource_id) AS copies
  FROM corpus WHERE resource_type IN ('Organization', 'Practitioner') AND resource_id IS NOT NULL
) WHERE rn = 1
"""

_CODE_FIELD = """CASE resource_type
  WHEN 'Condition' THEN '$.code' WHEN 'Observation' THEN '$.code' WHEN 'Procedure' THEN '$.code'
  WHEN 'AllergyIntolerance' THEN '$.code' WHEN 'MedicationRequest' THEN '$.medicationCodeableConcept'
  WHEN 'MedicationAdministration' THEN '$.medicationCodeableConcept' WHEN 'Immunization' THEN '$.vaccineCode'
  WHEN 'Device' THEN '$.type' END"""

_VOCAB = """CASE regexp_replace(system, '/+$', '')
  WHEN 'http://snomed.info/sct' THEN 'SNOMED' WHEN 'http://snomed.info/sct/32506021000036107' THEN 'SNOMED'
  WHEN 'http://loinc.org' THEN 'LOINC' WHEN 'http://www.nlm.nih.gov/research/umls/rxnorm' THEN 'RxNorm'
  WHEN 'http://hl7.org/fhir/sid/icd-10' THEN 'ICD10' WHEN 'http://hl7.org/fhir/sid/icd-10-cm' THEN 'ICD10CM'
  WHEN 'http://hl7.org/fhir/sid/cvx' THEN 'CVX' WHEN 'http://unitsofmeasure.org' THEN 'UCUM' END"""

CODES_CTE = CORPUS_CTE + f""",
facts AS (
  SELECT *, json_extract(j, {_CODE_FIELD} || '.coding[0]') AS coding
  FROM corpus WHERE resource_type IN ('Condition','Observation','Procedure','AllergyIntolerance',
    'MedicationRequest','MedicationAdministration','Immunization','Device')
),
codes0 AS (
  SELECT file_name, position, resource_type, j,
    CASE WHEN json_type(coding, '$.system') = 'VARCHAR' THEN json_extract_string(coding, '$.system') END AS system,
    CASE WHEN json_type(coding, '$.code') = 'VARCHAR' THEN json_extract_string(coding, '$.code') END AS code
  FROM facts
),
codes AS (SELECT *, {_VOCAB} AS vocabulary_id FROM codes0)
"""

EXTRACT_CODES = CODES_CTE + """
SELECT file_name, position, resource_type, system, code, vocabulary_id FROM codes
"""

# Resolution of (vocabulary_id, code) pairs held in a CTE named pairs.
_RESOLVE = """
best AS (
  SELECT p.vocabulary_id, p.code,
         arg_min(c.concept_id, (CASE WHEN c.standard_concept = 'S' THEN 0 ELSE 1 END, c.concept_id)) AS match_id
  FROM pairs p JOIN concept c ON c.concept_code = p.code AND c.vocabulary_id = p.vocabulary_id
  GROUP BY p.vocabulary_id, p.code
),
best2 AS (
  SELECT b.*, c.standard_concept = 'S' AS is_std FROM best b JOIN concept c ON c.concept_id = b.match_id
),
targets AS (
  SELECT b.vocabulary_id, b.code, min(r.concept_id_2) AS target_id
  FROM best2 b JOIN concept_relationship r ON r.concept_id_1 = b.match_id AND r.relationship_id = 'Maps to'
  JOIN concept t ON t.concept_id = r.concept_id_2 AND t.standard_concept = 'S'
  WHERE NOT coalesce(b.is_std, false)
  GROUP BY b.vocabulary_id, b.code
),
resolved AS (
  SELECT p.vocabulary_id, p.code,
    CASE WHEN p.vocabulary_id IS NULL OR p.code IS NULL THEN 'unknown_system'
         WHEN b.match_id IS NULL THEN 'code_absent'
         WHEN b.is_std THEN 'standard'
         WHEN t.target_id IS NOT NULL THEN 'remapped' ELSE 'no_target' END AS outcome,
    b.match_id, t.target_id
  FROM pairs p
  LEFT JOIN best2 b ON b.vocabulary_id = p.vocabulary_id AND b.code = p.code
  LEFT JOIN targets t ON t.vocabulary_id = p.vocabulary_id AND t.code = p.code
),
resolution AS (
  SELECT vocabulary_id, code,
    CAST(CASE outcome WHEN 'standard' THEN match_id WHEN 'remapped' THEN target_id ELSE 0 END AS BIGINT) AS concept_id,
    CAST(CASE WHEN outcome IN ('standard','remapped','no_target') THEN match_id ELSE 0 END AS BIGINT) AS source_concept_id,
    outcome
  FROM resolved
)
"""

RESOLVE_TO_STANDARD = CODES_CTE + """,
pairs AS (SELECT DISTINCT vocabulary_id, code FROM codes),
""" + _RESOLVE + """
SELECT vocabulary_id, code, concept_id, source_concept_id, outcome FROM resolution
"""

RESOLVE_UNITS = CORPUS_CTE + """,
units AS (
  SELECT DISTINCT CASE WHEN json_type(j, '$.valueQuantity.code') = 'VARCHAR'
                       THEN json_extract_string(j, '$.valueQuantity.code') END AS unit_code
  FROM corpus WHERE resource_type = 'Observation'
),
pairs AS (SELECT 'UCUM' AS vocabulary_id, unit_code AS code FROM units),
""" + _RESOLVE + """
SELECT u.unit_code, coalesce(r.concept_id, 0) AS unit_concept_id
FROM units u LEFT JOIN resolution r ON r.code IS NOT DISTINCT FROM u.unit_code
"""

CODE_SYSTEM_CENSUS = CODES_CTE + """,
per AS (SELECT system, count(*) AS facts, any_value(vocabulary_id) AS vocabulary_id FROM codes GROUP BY system),
loaded AS (SELECT vocabulary_id, count(*) AS n FROM concept GROUP BY vocabulary_id)
SELECT p.system, p.facts, p.vocabulary_id, coalesce(l.n, 0) AS concepts_loaded
FROM per p LEFT JOIN loaded l ON l.vocabulary_id = p.vocabulary_id
"""

UNMAPPED_CODES = CODES_CTE + f""",
withp AS (
  SELECT *, {_ref_key("json_extract(j, CASE WHEN resource_type IN ('Immunization','AllergyIntolerance','Device') THEN '$.patient' ELSE '$.subject' END)")} AS patient_key
  FROM codes
),
pairs AS (SELECT DISTINCT vocabulary_id, code FROM codes),
""" + _RESOLVE + """
SELECT w.system, w.code, any_value(w.vocabulary_id) AS vocabulary_id, any_value(r.outcome) AS outcome,
       count(*) AS facts, count(DISTINCT w.patient_key) AS patients
FROM withp w JOIN resolution r
  ON r.vocabulary_id IS NOT DISTINCT FROM w.vocabulary_id AND r.code IS NOT DISTINCT FROM w.code
WHERE r.concept_id = 0
GROUP BY w.system, w.code
"""

LOOKUP_CONCEPTS = """
SELECT concept_code, vocabulary_id,
       arg_min(concept_id, (CASE WHEN standard_concept = 'S' THEN 0 ELSE 1 END, concept_id)) AS concept_id,
       arg_min(concept_name, (CASE WHEN standard_concept = 'S' THEN 0 ELSE 1 END, concept_id)) AS concept_name,
       count(*) AS candidates
FROM concept GROUP BY concept_code, vocabulary_id
"""

VOCABULARY_CENSUS = """
WITH per AS (SELECT vocabulary_id, count(*) AS concepts FROM concept GROUP BY vocabulary_id),
tot AS (SELECT count(*) AS all_concepts, count(*) FILTER (WHERE standard_concept = 'S') AS all_standard FROM concept)
SELECT CAST(row_number() OVER (ORDER BY concepts DESC, vocabulary_id) AS INTEGER) AS rank, vocabulary_id, concepts,
       all_concepts, all_standard
FROM per, tot ORDER BY concepts DESC, vocabulary_id LIMIT 15
"""

CONCEPT_SET = """
WITH seeds AS (SELECT unnest([316866, 201826, 974166]) AS seed_id)
SELECT DISTINCT seed_id, concept_id FROM (
  SELECT s.seed_id, c.concept_id FROM seeds s JOIN concept c ON c.concept_id = s.seed_id
  UNION ALL
  SELECT s.seed_id, a.descendant_concept_id FROM seeds s
  JOIN concept sc ON sc.concept_id = s.seed_id
  JOIN concept_ancestor a ON a.ancestor_concept_id = s.seed_id
  JOIN concept d ON d.concept_id = a.descendant_concept_id AND d.invalid_reason IS NULL
)
"""

CONCEPT_HIERARCHY = """
SELECT a.descendant_concept_id AS related_id, c.concept_name, c.domain_id, c.standard_concept,
       a.min_levels_of_separation AS min_level, a.max_levels_of_separation AS max_level
FROM concept_ancestor a LEFT JOIN concept c ON c.concept_id = a.descendant_concept_id
WHERE a.ancestor_concept_id = 316866
"""

CDM_SOURCE = """
SELECT 'Synthetic FHIR exchange' AS cdm_source_name, 'FHIR' AS cdm_source_abbreviation, 'Data team' AS cdm_holder,
       CAST(NULL AS VARCHAR) AS source_description, CAST(NULL AS VARCHAR) AS source_documentation_reference,
       CAST(NULL AS VARCHAR) AS cdm_etl_reference, current_date AS source_release_date, current_date AS cdm_release_date,
       'CDM v5.4' AS cdm_version, 798878 AS cdm_version_concept_id,
       coalesce((SELECT max(vocabulary_version) FROM vocabulary WHERE vocabulary_id = 'None'), 'unknown') AS vocabulary_version
"""

RECONCILE_EXPORT = f"""
WITH m AS (SELECT export_id, body FROM export_manifest),
outs AS (
  SELECT m.export_id, e.value AS o FROM m,
  json_each(CASE WHEN json_type(m.body, '$.output') = 'ARRAY' THEN json_extract(m.body, '$.output') ELSE '[]' END) e
),
errs AS (
  SELECT m.export_id, e.value AS o FROM m,
  json_each(CASE WHEN json_type(m.body, '$.error') = 'ARRAY' THEN json_extract(m.body, '$.error') ELSE '[]' END) e
),
recv AS (SELECT file_name, count(*) AS n FROM fhir_ndjson WHERE trim(line, {_WS}) <> '' GROUP BY file_name),
o2 AS (
  SELECT export_id,
    string_split(json_extract_string(o, '$.url'), '/')[-2] || '/' || string_split(json_extract_string(o, '$.url'), '/')[-1] AS file,
    json_extract_string(o, '$.type') AS resource_type,
    TRY_CAST(json_extract(o, '$.count') AS BIGINT) AS stated
  FROM outs
)
SELECT o2.export_id, CASE WHEN stated IS NOT NULL AND stated <> coalesce(r.n, 0) THEN 'mismatch' ELSE 'ok' END AS kind,
       o2.file, o2.resource_type, o2.stated, coalesce(r.n, 0) AS received
FROM o2 LEFT JOIN recv r ON r.file_name = o2.file
UNION ALL
SELECT export_id, 'error_file',
  string_split(json_extract_string(o, '$.url'), '/')[-2] || '/' || string_split(json_extract_string(o, '$.url'), '/')[-1],
  json_extract_string(o, '$.type'), NULL, NULL
FROM errs
UNION ALL
SELECT export_id, 'no_output', NULL, NULL, NULL, NULL FROM m
WHERE coalesce(json_array_length(json_extract(body, '$.output')), 0) = 0
"""

PERSONS_CTE = DEDUP_CTE + """,
pats AS (
  SELECT *, CASE WHEN json_type(j, '$.birthDate') = 'VARCHAR' THEN json_extract_string(j, '$.birthDate') END AS bd,
         CASE WHEN json_type(j, '$.gender') = 'VARCHAR' THEN json_extract_string(j, '$.gender') END AS gender
  FROM dedup WHERE resource_type = 'Patient'
),
persons AS (
  SELECT * FROM pats WHERE resource_id IS NOT NULL AND regexp_matches(bd, '^[0-9]{4}')
)
"""

_GENDER = """CAST(CASE WHEN lower(p.gender) = 'male' AND EXISTS (SELECT 1 FROM concept WHERE concept_id = 8507) THEN 8507
     WHEN lower(p.gender) = 'female' AND EXISTS (SELECT 1 FROM concept WHERE concept_id = 8532) THEN 8532 ELSE 0 END AS INTEGER)"""

RESOLVE_GENDER = PERSONS_CTE + f"""
SELECT p.resource_id AS person_source_value, p.gender AS gender_source_value, {_GENDER} AS gender_concept_id
FROM persons p
"""

LINK_PROVIDER_SITE = DEDUP_CTE + f""",
enc AS (
  SELECT resource_id AS encounter_id,
         {_ref_key("json_extract(j, '$.serviceProvider')")} AS sp,
         {_ref_key("json_extract(j, '$.participant[0].individual')")} AS pr
  FROM dedup WHERE resource_type = 'Encounter' AND resource_id IS NOT NULL
),
orgs AS (SELECT DISTINCT resource_id FROM corpus WHERE resource_type = 'Organization' AND resource_id IS NOT NULL),
pracs AS (SELECT DISTINCT resource_id FROM corpus WHERE resource_type = 'Practitioner' AND resource_id IS NOT NULL)
SELECT e.encounter_id, o.resource_id AS care_site_org_id, p.resource_id AS provider_practitioner_id
FROM enc e LEFT JOIN orgs o ON o.resource_id = e.sp LEFT JOIN pracs p ON p.resource_id = e.pr
"""

ORPHAN_FACTS = PERSONS_CTE + f""",
f AS (
  SELECT file_name, position, resource_type, resource_id,
         {_ref_key("json_extract(j, CASE WHEN resource_type IN ('Immunization','AllergyIntolerance','Device') THEN '$.patient' ELSE '$.subject' END)")} AS patient_key
  FROM dedup WHERE resource_type IN ('Condition','Observation','Procedure','MedicationRequest',
    'MedicationAdministration','Immunization','AllergyIntolerance','Device')
)
SELECT f.* FROM f WHERE patient_key IS NULL OR patient_key NOT IN (SELECT resource_id FROM persons)
"""

ORACLE_SQL: dict[str, str] = {
    "rejected_inputs": REJECTED_INPUTS,
    "read_ndjson": READ_NDJSON,
    "resource_census": RESOURCE_CENSUS,
    "dedupe_entities": DEDUPE_ENTITIES,
    "extract_codes": EXTRACT_CODES,
    "resolve_to_standard": RESOLVE_TO_STANDARD,
    "resolve_units": RESOLVE_UNITS,
    "code_system_census": CODE_SYSTEM_CENSUS,
    "unmapped_codes": UNMAPPED_CODES,
    "lookup_concepts": LOOKUP_CONCEPTS,
    "vocabulary_census": VOCABULARY_CENSUS,
    "concept_set": CONCEPT_SET,
    "concept_hierarchy": CONCEPT_HIERARCHY,
    "cdm_source": CDM_SOURCE,
    "reconcile_export": RECONCILE_EXPORT,
    "resolve_gender": RESOLVE_GENDER,
    "link_provider_site": LINK_PROVIDER_SITE,
    "orphan_facts": ORPHAN_FACTS,
}


# ---------------------------------------------------------------- mappers

def _date(expr: str) -> str:
    """Local date of a FHIR date-time text: its first ten characters, when a real day."""
    s = f"substr({expr}, 1, 10)"
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"


def _str(path: str, src: str = "j") -> str:
    return f"(CASE WHEN json_type({src}, '{path}') = 'VARCHAR' THEN json_extract_string({src}, '{path}') END)"


def _first_present(*exprs: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({e}, '')" for e in exprs) + ")"


VISITS_CTE = PERSONS_CTE + f""",
enc AS (
  SELECT resource_id AS encounter_id, {_ref_key("json_extract(j, '$.subject')")} AS subject_key,
         {_str('$.status')} AS status, {_str('$.class.code')} AS class_code,
         {_date(_str('$.period.start'))} AS start_date, nullif({_str('$.period.end')}, '') AS end_raw,
         {_ref_key("json_extract(j, '$.serviceProvider')")} AS sp,
         {_ref_key("json_extract(j, '$.participant[0].individual')")} AS pr
  FROM dedup WHERE resource_type = 'Encounter' AND resource_id IS NOT NULL
),
visits AS (
  SELECT * FROM enc
  WHERE subject_key IN (SELECT resource_id FROM persons)
    AND NOT coalesce(status IN ('cancelled', 'entered-in-error', 'planned'), false)
    AND start_date IS NOT NULL
)
"""

MAP_VISIT = VISITS_CTE + f""",
orgs AS (SELECT DISTINCT resource_id FROM corpus WHERE resource_type = 'Organization' AND resource_id IS NOT NULL),
pracs AS (SELECT DISTINCT resource_id FROM corpus WHERE resource_type = 'Practitioner' AND resource_id IS NOT NULL)
SELECT v.encounter_id, v.subject_key AS person_source_value,
  CAST(CASE WHEN v.class_code IN ('IMP','ACUTE','NONAC') THEN 9201 WHEN v.class_code IN ('AMB','OBSENC','VR','HH') THEN 9202
            WHEN v.class_code = 'EMER' THEN 9203 ELSE 0 END AS INTEGER) AS visit_concept_id,
  v.start_date AS visit_start_date, coalesce({_date('v.end_raw')}, v.start_date) AS visit_end_date,
  32817 AS visit_type_concept_id, v.class_code AS visit_source_value,
  o.resource_id AS care_site_org_id, p.resource_id AS provider_practitioner_id
FROM visits v LEFT JOIN orgs o ON o.resource_id = v.sp LEFT JOIN pracs p ON p.resource_id = v.pr
"""

MAP_PERSON = PERSONS_CTE + f""",
exts AS (
  SELECT p.resource_id, CAST(e.key AS INTEGER) AS i, e.value AS ext, {_str('$.url', 'e.value')} AS url
  FROM persons p, json_each(CASE WHEN json_type(p.j, '$.extension') = 'ARRAY' THEN json_extract(p.j, '$.extension') ELSE '[]' END) e
),
first_ext AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource_id, url ORDER BY i) AS rn FROM exts
                 WHERE url IN ('http://hl7.org/fhir/us/core/StructureDefinition/us-core-race',
                               'http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity')) WHERE rn = 1
),
subs AS (
  SELECT f.resource_id, f.url, CAST(s.key AS INTEGER) AS i, {_str('$.url', 's.value')} AS sub_url,
         CASE WHEN {_str('$.url', 's.value')} = 'text' THEN {_str('$.valueString', 's.value')}
              ELSE {_str('$.valueCoding.display', 's.value')} END AS v
  FROM first_ext f, json_each(CASE WHEN json_type(f.ext, '$.extension') = 'ARRAY' THEN json_extract(f.ext, '$.extension') ELSE '[]' END) s
),
picked AS (
  SELECT resource_id, url, v FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_id, url ORDER BY i) AS rn FROM subs WHERE sub_url IN ('text', 'ombCategory')
  ) WHERE rn = 1
)
SELECT p.resource_id AS person_source_value, CAST(substr(p.bd, 1, 4) AS INTEGER) AS year_of_birth,
  CASE WHEN length(p.bd) >= 7 AND regexp_matches(substr(p.bd, 6, 2), '^(0[1-9]|1[0-2])$') THEN CAST(substr(p.bd, 6, 2) AS INTEGER) END AS month_of_birth,
  CASE WHEN regexp_matches(p.bd, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(p.bd, '%Y-%m-%d') IS NOT NULL THEN CAST(substr(p.bd, 9, 2) AS INTEGER) END AS day_of_birth,
  CASE WHEN regexp_matches(p.bd, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(p.bd, '%Y-%m-%d') END AS birth_datetime,
  {_GENDER} AS gender_concept_id, p.gender AS gender_source_value,
  r.v AS race_source_value, e.v AS ethnicity_source_value, 0 AS race_concept_id, 0 AS ethnicity_concept_id
FROM persons p
LEFT JOIN picked r ON r.resource_id = p.resource_id AND r.url = 'http://hl7.org/fhir/us/core/StructureDefinition/us-core-race'
LEFT JOIN picked e ON e.resource_id = p.resource_id AND e.url = 'http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity'
"""


def _fact_sql(rtype: str, patient_field: str, status_expr: str, denied: list[str], start_expr: str, code_field: str,
              domain: str, type_concept: int, visit_ref: str, extra: str) -> str:
    """Reference SQL of a guarded fact mapper (drug, allergy, device)."""
    deny = ", ".join(f"'{x}'" for x in denied)
    return VISITS_CTE + f""",
f AS (
  SELECT d.*, {_ref_key(f"json_extract(j, '$.{patient_field}')")} AS pk, {status_expr} AS status,
         {_date(start_expr)} AS start_date, {visit_ref} AS visit_ref,
         json_extract(j, '$.{code_field}.coding[0]') AS coding
  FROM dedup d WHERE resource_type = '{rtype}'
),
acc AS (
  SELECT *, {_str('$.system', 'coding')} AS system, {_str('$.code', 'coding')} AS code FROM f
  WHERE pk IN (SELECT resource_id FROM persons) AND NOT coalesce(status IN ({deny}), false) AND start_date IS NOT NULL
),
acc2 AS (
  SELECT *, {_VOCAB} AS vocabulary_id,
         CASE WHEN visit_ref IN (SELECT encounter_id FROM visits) THEN visit_ref END AS visit_key
  FROM acc
),
pairs AS (SELECT DISTINCT vocabulary_id, code FROM acc2),
{_RESOLVE.strip()}
SELECT a.resource_id AS source_id, a.pk AS person_source_value,
  CAST(CASE WHEN c.domain_id = '{domain}' THEN r.concept_id ELSE 0 END AS BIGINT) AS concept_id,
  r.source_concept_id, a.code AS source_value, a.start_date, {type_concept} AS type_concept_id, {extra}
FROM acc2 a
JOIN resolution r ON r.vocabulary_id IS NOT DISTINCT FROM a.vocabulary_id AND r.code IS NOT DISTINCT FROM a.code
LEFT JOIN concept c ON c.concept_id = r.concept_id
"""


_STATUS = _str("$.status")
_VERIFICATION = _str("$.verificationStatus.coding[0].code")
_ENCOUNTER = _ref_key("json_extract(j, '$.encounter')")
_CONTEXT = _ref_key("json_extract(j, '$.context')")

MAP_PRESCRIPTION = _fact_sql(
    "MedicationRequest", "subject", _STATUS, ["entered-in-error", "draft", "cancelled"], _str("$.authoredOn"),
    "medicationCodeableConcept", "Drug", 32838, _ENCOUNTER,
    "a.start_date AS end_date, CASE WHEN a.status = 'stopped' THEN 'stopped' END AS stop_reason, a.visit_key",
)
MAP_IMMUNIZATION = _fact_sql(
    "Immunization", "patient", _STATUS, ["entered-in-error", "not-done"], _str("$.occurrenceDateTime"),
    "vaccineCode", "Drug", 32817, _ENCOUNTER,
    f"a.start_date AS end_date, {_str('$.lotNumber', 'a.j')} AS lot_number, a.visit_key",
)
MAP_ADMINISTRATION = _fact_sql(
    "MedicationAdministration", "subject", _STATUS, ["entered-in-error", "not-done", "cancelled"],
    _first_present(_str("$.effectiveDateTime"), _str("$.effectivePeriod.start")),
    "medicationCodeableConcept", "Drug", 32818,
    f"CASE WHEN json_extract(j, '$.context') IS NOT NULL THEN {_CONTEXT} ELSE {_ENCOUNTER} END",
    "a.start_date AS end_date, a.visit_key",
)
MAP_ALLERGY = _fact_sql(
    "AllergyIntolerance", "patient", _VERIFICATION, ["refuted", "entered-in-error"],
    _first_present(_str("$.recordedDate"), _str("$.onsetDateTime")),
    "code", "Observation", 32817, "NULL",
    f"CAST(NULL AS DATE) AS end_date, {_str('$.criticality', 'a.j')} AS value_as_string, "
    f"{_str('$.criticality', 'a.j')} AS value_source_value",
)
MAP_DEVICE = _fact_sql(
    "Device", "patient", _STATUS, ["entered-in-error"], _str("$.manufactureDate"),
    "type", "Device", 32817, "NULL",
    f"CAST(NULL AS DATE) AS end_date, {_str('$.udiCarrier[0].deviceIdentifier', 'a.j')} AS unique_device_id",
)

ORACLE_SQL.update({
    "map_person": MAP_PERSON,
    "map_visit": MAP_VISIT,
    "map_prescription": MAP_PRESCRIPTION,
    "map_immunization": MAP_IMMUNIZATION,
    "map_administration": MAP_ADMINISTRATION,
    "map_allergy": MAP_ALLERGY,
    "map_device": MAP_DEVICE,
})


_ORGS_CTE = DEDUP_CTE + f""",
orgs AS (
  SELECT resource_id, {_str('$.name')} AS name, {_str('$.type[0].coding[0].code')} AS pos_code,
         {_str('$.address[0].line[0]')} AS address_1, {_str('$.address[0].city')} AS city,
         {_str('$.address[0].state')} AS state, {_str('$.address[0].postalCode')} AS zip,
         {_str('$.address[0].country')} AS country_source_value
  FROM dedup WHERE resource_type = 'Organization' AND resource_id IS NOT NULL
),
orgs2 AS (
  SELECT *, coalesce(nullif(address_1, ''), nullif(city, ''), nullif(state, ''), nullif(zip, ''),
                     nullif(country_source_value, '')) IS NOT NULL AS usable
  FROM orgs
)
"""

MAP_LOCATION = _ORGS_CTE + """
SELECT DISTINCT address_1, city, state, zip, country_source_value,
  coalesce(nullif(concat_ws(' ', nullif(address_1, ''), nullif(city, ''), nullif(state, ''), nullif(zip, '')), ''), '<no address>')
    AS location_source_value
FROM orgs2 WHERE usable
"""

MAP_CARE_SITE = _ORGS_CTE + """
SELECT resource_id AS care_site_source_value, name AS care_site_name, pos_code AS place_of_service_source_value,
  0 AS place_of_service_concept_id,
  CASE WHEN usable THEN address_1 END AS address_1, CASE WHEN usable THEN city END AS city,
  CASE WHEN usable THEN state END AS state, CASE WHEN usable THEN zip END AS zip,
  CASE WHEN usable THEN country_source_value END AS country_source_value
FROM orgs2
"""

MAP_PROVIDER = DEDUP_CTE + f""",
pr AS (SELECT resource_id, j, {_str('$.gender')} AS gender FROM dedup WHERE resource_type = 'Practitioner' AND resource_id IS NOT NULL),
parts AS (
  SELECT resource_id, 0 AS grp, 0 AS i, {_str('$.name[0].prefix[0]')} AS part FROM pr
  UNION ALL
  SELECT p.resource_id, 1, CAST(g.key AS INTEGER), CASE WHEN json_type(g.value) = 'VARCHAR' THEN json_extract_string(g.value, '$') END
  FROM pr p, json_each(CASE WHEN json_type(p.j, '$.name[0].given') = 'ARRAY' THEN json_extract(p.j, '$.name[0].given') ELSE '[]' END) g
  UNION ALL
  SELECT resource_id, 2, 0, {_str('$.name[0].family')} FROM pr
),
names AS (
  SELECT resource_id, string_agg(part, ' ' ORDER BY grp, i) AS provider_name FROM parts
  WHERE part IS NOT NULL AND part <> '' GROUP BY resource_id
),
npis AS (
  SELECT resource_id, npi FROM (
    SELECT p.resource_id, {_str('$.value', 'i.value')} AS npi, row_number() OVER (PARTITION BY p.resource_id ORDER BY CAST(i.key AS INTEGER)) AS rn
    FROM pr p, json_each(CASE WHEN json_type(p.j, '$.identifier') = 'ARRAY' THEN json_extract(p.j, '$.identifier') ELSE '[]' END) i
    WHERE {_str('$.system', 'i.value')} = 'http://hl7.org/fhir/sid/us-npi'
  ) WHERE rn = 1
)
SELECT p.resource_id AS provider_source_value, n.provider_name, x.npi, p.gender AS gender_source_value,
  CAST(CASE WHEN lower(p.gender) = 'male' AND EXISTS (SELECT 1 FROM concept WHERE concept_id = 8507) THEN 8507
            WHEN lower(p.gender) = 'female' AND EXISTS (SELECT 1 FROM concept WHERE concept_id = 8532) THEN 8532 ELSE 0 END AS INTEGER)
    AS gender_concept_id
FROM pr p LEFT JOIN names n ON n.resource_id = p.resource_id LEFT JOIN npis x ON x.resource_id = p.resource_id
"""

REFERENCE_EDGES = CORPUS_CTE + f""",
single AS (
  SELECT c.file_name, c.position, c.resource_type, f.field, 0 AS item, json_extract(c.j, '$.' || f.field) AS ref
  FROM corpus c, (SELECT unnest(['subject', 'patient', 'encounter', 'context', 'serviceProvider']) AS field) f
),
parts AS (
  SELECT c.file_name, c.position, c.resource_type, 'participant.individual' AS field, CAST(p.key AS INTEGER) AS item,
         json_extract(p.value, '$.individual') AS ref
  FROM corpus c, json_each(CASE WHEN json_type(c.j, '$.participant') = 'ARRAY' THEN json_extract(c.j, '$.participant') ELSE '[]' END) p
),
refs AS (SELECT * FROM single UNION ALL SELECT * FROM parts),
keyed AS (
  SELECT *, {_ref_key('ref')} AS target_id FROM refs WHERE json_type(ref) = 'OBJECT'
)
SELECT file_name, position, resource_type, field, item, target_id,
  (json_extract(ref, '$.identifier') IS NOT NULL AND json_type(ref, '$.identifier') <> 'NULL'
   AND CAST(json_extract(ref, '$.identifier') AS VARCHAR) NOT IN ('{{}}', '[]', '""') AND target_id IS NULL) AS identifier_only
FROM keyed
"""

DRUG_EXPOSURES = f"""
SELECT person_source_value, source_id, concept_id, start_date, end_date FROM ({MAP_PRESCRIPTION})
UNION ALL SELECT person_source_value, source_id, concept_id, start_date, end_date FROM ({MAP_IMMUNIZATION})
UNION ALL SELECT person_source_value, source_id, concept_id, start_date, end_date FROM ({MAP_ADMINISTRATION})
"""

INGREDIENT_ROLLUP = f"""
WITH ex AS ({DRUG_EXPOSURES}),
ing AS (SELECT concept_id FROM concept WHERE concept_class_id = 'Ingredient' AND standard_concept = 'S'),
clo AS (
  SELECT DISTINCT a.ancestor_concept_id AS ingredient_concept_id, a.descendant_concept_id AS concept_id
  FROM concept_ancestor a JOIN ing ON ing.concept_id = a.ancestor_concept_id
)
SELECT e.person_source_value, e.source_id, clo.ingredient_concept_id, e.start_date, e.end_date
FROM ex e JOIN clo ON clo.concept_id = e.concept_id WHERE e.concept_id <> 0
"""

def _with_era(rows: str, concept: str) -> str:
    """Each row with the first day of its era.

    An era opens on a day for which no earlier row reaches back to within 30 days.
    A row belongs to the last era that opened by its start.
    """
    same = f"x.person_source_value = r.person_source_value AND x.{concept} = r.{concept}"
    return f"""
  SELECT r.*, x.opens FROM {rows} r ASOF JOIN (
    SELECT DISTINCT person_source_value, {concept}, start_date AS opens FROM {rows} r
    WHERE NOT EXISTS (FROM {rows} x WHERE {same} AND x.start_date < r.start_date AND r.start_date - x.end_date <= 30)
  ) x ON {same} AND r.start_date >= x.opens"""


DRUG_ERA_CTE = f"""
WITH roll AS ({INGREDIENT_ROLLUP}),
eras AS (
  SELECT person_source_value, ingredient_concept_id AS drug_concept_id, opens AS drug_era_start_date,
         max(end_date) AS drug_era_end_date, CAST(count(*) AS INTEGER) AS drug_exposure_count,
         CAST(greatest(0, max(end_date) - opens + 1 - sum(end_date - start_date + 1)) AS INTEGER) AS gap_days
  FROM ({_with_era("roll", "ingredient_concept_id")}) GROUP BY person_source_value, ingredient_concept_id, opens
)
"""

DRUG_ERA = DRUG_ERA_CTE + """
SELECT person_source_value, drug_concept_id, drug_era_start_date, drug_era_end_date, drug_exposure_count, gap_days FROM eras
"""

ERA_SUMMARY = DRUG_ERA_CTE + """,
e2 AS (SELECT *, drug_era_end_date - drug_era_start_date + 1 AS len FROM eras)
SELECT drug_concept_id, (SELECT concept_name FROM concept c WHERE c.concept_id = e2.drug_concept_id) AS ingredient_name,
  count(*) AS eras, sum(drug_exposure_count) AS exposures, avg(len) AS mean_days, CAST(max(len) AS INTEGER) AS longest_days,
  arg_min(person_source_value, (-len, person_source_value, drug_era_start_date)) AS longest_person
FROM e2 GROUP BY drug_concept_id
"""

DRUG_ENTRY = f"""
WITH ex AS ({DRUG_EXPOSURES}),
cs AS (
  SELECT concept_id FROM concept WHERE concept_id = 974166
  UNION SELECT a.descendant_concept_id FROM concept_ancestor a
  JOIN concept s ON s.concept_id = a.ancestor_concept_id
  JOIN concept d ON d.concept_id = a.descendant_concept_id AND d.invalid_reason IS NULL
  WHERE a.ancestor_concept_id = 974166
)
SELECT person_source_value, source_id, start_date, end_date FROM ex WHERE concept_id IN (SELECT concept_id FROM cs)
"""

FIRST_OCCURRENCE = f"""
SELECT person_source_value, source_id, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY person_source_value ORDER BY start_date, source_id NULLS LAST) AS rn
  FROM ({DRUG_ENTRY})
) WHERE rn = 1
"""

# Reference SQL whose job adds an id column with open values (compared without it).
ORACLE_SQL_WITHOUT_IDS: dict[str, tuple[str, list[str]]] = {
    "drug_era": (DRUG_ERA, ["drug_era_id"]),
}

ORACLE_SQL.update({
    "map_location": MAP_LOCATION,
    "map_care_site": MAP_CARE_SITE,
    "map_provider": MAP_PROVIDER,
    "reference_edges": REFERENCE_EDGES,
    "ingredient_rollup": INGREDIENT_ROLLUP,
    "era_summary": ERA_SUMMARY,
    "drug_entry": DRUG_ENTRY,
    "first_occurrence": FIRST_OCCURRENCE,
})


INGEST_NDJSON_STREAM = CORPUS_CTE + """,
parsed AS (
  SELECT CASE WHEN json_type(line, '$.resourceType') = 'VARCHAR' THEN json_extract_string(line, '$.resourceType') END AS resource_type,
         CASE WHEN json_type(line, '$.id') = 'VARCHAR' THEN json_extract_string(line, '$.id') END AS resource_id
  FROM nd_lines WHERE NOT blank AND ok
)
SELECT resource_type, count(*) AS lines, count(DISTINCT resource_id) AS distinct_ids, 0 AS quarantined
FROM parsed GROUP BY resource_type
UNION ALL
SELECT '<malformed>', count(*), 0, count(*) FROM nd_lines WHERE NOT blank AND NOT ok
"""

MISSING_REFERENCES = CORPUS_CTE + r""",
raw_refs AS (
  SELECT unnest(regexp_extract_all(CAST(json(j) AS VARCHAR), '"reference"\s*:\s*"((?:[^"\\]|\\.)*)"', 1)) AS raw FROM corpus
),
refs AS (SELECT json_extract_string('"' || raw || '"', '$') AS ref FROM raw_refs),
cands AS (
  SELECT split_part(ref, '/_history/', 1) AS cut FROM refs
  WHERE contains(ref, '/') AND NOT starts_with(ref, 'urn:') AND NOT starts_with(ref, '#')
),
targets AS (
  SELECT DISTINCT CASE WHEN starts_with(cut, 'http') THEN string_split(cut, '/')[-2] || '/' || string_split(cut, '/')[-1] ELSE cut END AS target
  FROM cands
),
wanted AS (SELECT target, split_part(target, '/', 1) AS target_type FROM targets
           WHERE split_part(target, '/', 1) IN ('Practitioner', 'Organization', 'Location', 'Medication')),
present AS (SELECT DISTINCT resource_type || '/' || resource_id AS target FROM corpus WHERE resource_id IS NOT NULL AND resource_type IS NOT NULL)
SELECT target, target_type FROM wanted WHERE target NOT IN (SELECT target FROM present)
"""

_TSV_TABLE = "lower(regexp_replace(string_split(file_name, '/')[-1], '\\.[^.]*$', ''))"

LOAD_VOCABULARY = f"""
WITH t AS (
  SELECT *, {_TSV_TABLE} AS table_name FROM vocab_tsv
  WHERE file_name LIKE '%.csv' AND {_TSV_TABLE} IN ('concept', 'concept_relationship', 'concept_ancestor', 'vocabulary')
),
h AS (SELECT file_name, string_split(line, chr(9)) AS cols FROM t WHERE line_no = 1),
rows AS (
  SELECT t.table_name, string_split(t.line, chr(9)) AS f, h.cols FROM t JOIN h USING (file_name)
  WHERE t.line_no > 1 AND t.line <> ''
),
k AS (
  SELECT table_name,
    CAST(nullif(f[list_position(cols, 'concept_id')], '') AS BIGINT) AS concept_id,
    CAST(nullif(f[list_position(cols, 'concept_id_1')], '') AS BIGINT) AS c1,
    CAST(nullif(f[list_position(cols, 'concept_id_2')], '') AS BIGINT) AS c2,
    nullif(f[list_position(cols, 'relationship_id')], '') AS rel,
    CAST(nullif(f[list_position(cols, 'ancestor_concept_id')], '') AS BIGINT) AS anc,
    CAST(nullif(f[list_position(cols, 'descendant_concept_id')], '') AS BIGINT) AS des,
    nullif(f[list_position(cols, 'vocabulary_id')], '') AS voc
  FROM rows
)
SELECT table_name, count(*) FILTER (WHERE NOT (
    (table_name = 'concept' AND concept_id IN (SELECT concept_id FROM concept))
 OR (table_name = 'concept_relationship' AND EXISTS (SELECT 1 FROM concept_relationship r
        WHERE r.concept_id_1 = k.c1 AND r.concept_id_2 = k.c2 AND r.relationship_id = k.rel))
 OR (table_name = 'concept_ancestor' AND EXISTS (SELECT 1 FROM concept_ancestor a
        WHERE a.ancestor_concept_id = k.anc AND a.descendant_concept_id = k.des))
 OR (table_name = 'vocabulary' AND voc IN (SELECT vocabulary_id FROM vocabulary))
)) AS rows_added
FROM k GROUP BY table_name
"""

ORACLE_SQL.update({
    "ingest_ndjson_stream": INGEST_NDJSON_STREAM,
    "missing_references": MISSING_REFERENCES,
    "load_vocabulary": LOAD_VOCABULARY,
})


# ---------------------------------------------------------------- routed facts

_PATIENT_REF = _ref_key(
    "json_extract(j, CASE WHEN resource_type IN ('Immunization','AllergyIntolerance','Device') THEN '$.patient' ELSE '$.subject' END)"
)
_FACT_START = f"""CASE resource_type
  WHEN 'Condition' THEN {_first_present(_str('$.onsetDateTime'), _str('$.recordedDate'))}
  WHEN 'Observation' THEN {_first_present(_str('$.effectiveDateTime'), _str('$.issued'))}
  WHEN 'Procedure' THEN {_first_present(_str('$.performedPeriod.start'), _str('$.performedDateTime'))}
  WHEN 'MedicationRequest' THEN nullif({_str('$.authoredOn')}, '')
  WHEN 'Immunization' THEN nullif({_str('$.occurrenceDateTime')}, '')
  WHEN 'MedicationAdministration' THEN {_first_present(_str('$.effectiveDateTime'), _str('$.effectivePeriod.start'))}
  WHEN 'AllergyIntolerance' THEN {_first_present(_str('$.recordedDate'), _str('$.onsetDateTime'))}
  WHEN 'Device' THEN nullif({_str('$.manufactureDate')}, '') END"""
_FACT_END = f"""CASE resource_type WHEN 'Condition' THEN nullif({_str('$.abatementDateTime')}, '')
  WHEN 'Procedure' THEN nullif({_str('$.performedPeriod.end')}, '') END"""
_FACT_DENIED = """CASE resource_type
  WHEN 'Condition' THEN status IN ('refuted', 'entered-in-error')
  WHEN 'Observation' THEN status IN ('entered-in-error', 'cancelled')
  WHEN 'Procedure' THEN status IN ('entered-in-error', 'not-done', 'stopped')
  WHEN 'MedicationRequest' THEN status IN ('entered-in-error', 'draft', 'cancelled')
  WHEN 'Immunization' THEN status IN ('entered-in-error', 'not-done')
  WHEN 'MedicationAdministration' THEN status IN ('entered-in-error', 'not-done', 'cancelled')
  WHEN 'AllergyIntolerance' THEN status IN ('refuted', 'entered-in-error')
  WHEN 'Device' THEN status IN ('entered-in-error') END"""

ROUTED_CTE = VISITS_CTE + f""",
f0 AS (
  SELECT file_name, position, resource_type, resource_id, j, {_PATIENT_REF} AS pk,
    CASE WHEN resource_type IN ('Condition', 'AllergyIntolerance') THEN {_VERIFICATION} ELSE {_STATUS} END AS status,
    {_date(_FACT_START)} AS start_date, {_FACT_END} AS end_raw,
    json_extract(j, {_CODE_FIELD} || '.coding[0]') AS coding
  FROM dedup WHERE resource_type IN ('Condition','Observation','Procedure','MedicationRequest',
    'MedicationAdministration','Immunization','AllergyIntolerance','Device')
),
f1 AS (
  SELECT *, {_str('$.system', 'coding')} AS system, {_str('$.code', 'coding')} AS code FROM f0
  WHERE pk IN (SELECT resource_id FROM persons) AND NOT coalesce({_FACT_DENIED}, false) AND start_date IS NOT NULL
),
f2 AS (SELECT *, {_VOCAB} AS vocabulary_id FROM f1),
pairs AS (SELECT DISTINCT vocabulary_id, code FROM f2),
{_RESOLVE.strip()},
f3 AS (
  SELECT f2.*, r.concept_id AS resolved, c.domain_id AS domain
  FROM f2 JOIN resolution r ON r.vocabulary_id IS NOT DISTINCT FROM f2.vocabulary_id AND r.code IS NOT DISTINCT FROM f2.code
  LEFT JOIN concept c ON c.concept_id = r.concept_id AND r.concept_id <> 0
),
f4 AS (
  SELECT *,
    CASE resource_type
      WHEN 'Condition' THEN CASE WHEN resolved = 0 THEN 'condition_occurrence'
        WHEN domain = 'Condition' THEN 'condition_occurrence' WHEN domain = 'Observation' THEN 'observation'
        WHEN domain = 'Measurement' THEN 'measurement' WHEN domain = 'Procedure' THEN 'procedure_occurrence'
        WHEN domain = 'Drug' THEN 'drug_exposure' END
      WHEN 'Observation' THEN CASE WHEN resolved <> 0 AND domain = 'Measurement' THEN 'measurement' ELSE 'observation' END
      WHEN 'Procedure' THEN CASE WHEN resolved <> 0 AND domain = 'Observation' THEN 'observation'
        WHEN resolved <> 0 AND domain = 'Measurement' THEN 'measurement' ELSE 'procedure_occurrence' END
      WHEN 'AllergyIntolerance' THEN 'observation'
      WHEN 'Device' THEN 'device_exposure'
      ELSE 'drug_exposure' END AS target_table
  FROM f3
),
routed AS (
  SELECT *,
    CASE WHEN resource_type IN ('MedicationRequest', 'Immunization', 'MedicationAdministration') THEN start_date
         WHEN resource_type = 'Condition' AND target_table = 'drug_exposure' THEN coalesce({_date('end_raw')}, start_date)
         WHEN resource_type = 'Condition' AND target_table IN ('condition_occurrence', 'procedure_occurrence') THEN {_date('end_raw')}
         WHEN resource_type = 'Procedure' AND target_table = 'procedure_occurrence' THEN {_date('end_raw')} END AS end_date,
    CASE WHEN resource_type = 'Condition' THEN resolved
         WHEN resource_type = 'Observation' AND (resolved = 0 OR domain IN ('Observation', 'Measurement')) THEN resolved
         WHEN resource_type = 'Procedure' AND (resolved = 0 OR domain IN ('Observation', 'Measurement', 'Procedure')) THEN resolved
         WHEN resource_type IN ('MedicationRequest', 'Immunization', 'MedicationAdministration') AND domain = 'Drug' THEN resolved
         WHEN resource_type = 'AllergyIntolerance' AND domain = 'Observation' THEN resolved
         WHEN resource_type = 'Device' AND domain = 'Device' THEN resolved ELSE 0 END AS concept_id
  FROM f4 WHERE target_table IS NOT NULL
)
"""

ROUTING_SUMMARY = ROUTED_CTE + """
SELECT resource_type, target_table, count(*) AS rows FROM routed GROUP BY resource_type, target_table
"""

OBSERVATION_PERIOD = ROUTED_CTE + f""",
ev AS (
  SELECT subject_key AS p, start_date AS s, coalesce({_date('end_raw')}, start_date) AS e FROM visits
  UNION ALL
  SELECT pk, start_date, end_date FROM routed
  WHERE target_table IN ('condition_occurrence', 'measurement', 'observation', 'drug_exposure')
)
SELECT p AS person_source_value, min(least(s, coalesce(e, s))) AS observation_period_start_date,
       max(greatest(s, coalesce(e, s))) AS observation_period_end_date, 32882 AS period_type_concept_id
FROM ev GROUP BY p
"""

CONDITION_ERA = ROUTED_CTE + f""",
diagnoses AS (
  SELECT pk AS person_source_value, concept_id, start_date, coalesce(end_date, start_date) AS end_date
  FROM routed WHERE target_table = 'condition_occurrence' AND concept_id <> 0
)
SELECT person_source_value, concept_id AS condition_concept_id, opens AS condition_era_start_date,
       max(end_date) AS condition_era_end_date, CAST(count(*) AS INTEGER) AS condition_occurrence_count
FROM ({_with_era("diagnoses", "concept_id")}) GROUP BY person_source_value, concept_id, opens
"""

ORACLE_SQL["routing_summary"] = ROUTING_SUMMARY
ORACLE_SQL_WITHOUT_IDS["observation_period"] = (OBSERVATION_PERIOD, ["observation_period_id"])
ORACLE_SQL_WITHOUT_IDS["condition_era"] = (CONDITION_ERA, ["condition_era_id"])


def _cohort_sql(definition_id: int, seed: int, entry: str, min_age: int | None, first_ever: bool) -> str:
    """Reference SQL of a study cohort: entry events, windows, first qualifying event, exit at period end."""
    source = "'condition_occurrence'" if entry == "condition" else "'drug_exposure'"
    types = "" if entry == "condition" else "AND resource_type IN ('MedicationRequest','Immunization','MedicationAdministration')"
    end = "coalesce(end_date, start_date + 1)"
    age = f"AND year(e.start_date) - p.yob >= {min_age}" if min_age is not None else ""
    first = """, e0 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_source_value ORDER BY start_date, source_id NULLS LAST) AS rn
                 FROM e_all) WHERE rn = 1
)""" if first_ever else ", e0 AS (SELECT * FROM e_all)"
    events_cte = OBSERVATION_PERIOD.rsplit("SELECT p AS person_source_value", 1)[0].rstrip()
    return events_cte + f""",
periods AS (
  SELECT p AS person_source_value, min(least(s, coalesce(e, s))) AS op_start, max(greatest(s, coalesce(e, s))) AS op_end
  FROM ev GROUP BY p
),
cs AS (
  SELECT concept_id FROM concept WHERE concept_id = {seed}
  UNION SELECT a.descendant_concept_id FROM concept_ancestor a
  JOIN concept s ON s.concept_id = a.ancestor_concept_id
  JOIN concept d ON d.concept_id = a.descendant_concept_id AND d.invalid_reason IS NULL
  WHERE a.ancestor_concept_id = {seed}
),
e_all AS (
  SELECT pk AS person_source_value, resource_id AS source_id, start_date, {end} AS end_date FROM routed
  WHERE target_table = {source} {types} AND concept_id IN (SELECT concept_id FROM cs)
){first},
pyob AS (SELECT resource_id AS person_source_value, CAST(substr(bd, 1, 4) AS INTEGER) AS yob FROM persons),
q AS (
  SELECT e.*, o.op_end FROM e0 e JOIN pyob p ON p.person_source_value = e.person_source_value
  JOIN periods o ON o.person_source_value = e.person_source_value
  WHERE o.op_start + 365 <= e.start_date AND e.start_date <= o.op_end {age}
),
lim AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_source_value ORDER BY start_date, source_id NULLS LAST) AS rn2
                 FROM q) WHERE rn2 = 1
)
SELECT {definition_id} AS cohort_definition_id, person_source_value, start_date AS cohort_start_date,
       op_end AS cohort_end_date FROM lim
"""


COHORT_HYPERTENSION_ADULTS = _cohort_sql(1, 316866, "condition", 18, False)
COHORT_T2DM_ANY = _cohort_sql(2, 201826, "condition", None, False)
COHORT_HCTZ_NEW_USERS = _cohort_sql(3, 974166, "drug", None, True)

ORACLE_SQL.update({
    "cohort_hypertension_adults": COHORT_HYPERTENSION_ADULTS,
    "cohort_t2dm_any": COHORT_T2DM_ANY,
    "cohort_hctz_new_users": COHORT_HCTZ_NEW_USERS,
})


_MEMBERS = """SELECT 'cohort_{}' AS cohort, person_source_value, cohort_start_date, cohort_end_date FROM ({})"""
_CHRONIC_COHORTS = [("hypertension_adults", COHORT_HYPERTENSION_ADULTS), ("t2dm_any", COHORT_T2DM_ANY)]
_ALL_COHORTS = [*_CHRONIC_COHORTS, ("hctz_new_users", COHORT_HCTZ_NEW_USERS)]

COHORT_CHARACTERISTICS = ROUTED_CTE + f""",
members AS ({" UNION ALL ".join(_MEMBERS.format(*c) for c in _ALL_COHORTS)})
SELECT cohort, CAST(r.concept_id AS BIGINT) AS concept_id, any_value(c.concept_name) AS concept_name,
       count(DISTINCT person_source_value) AS people, any_value(n) AS cohort_people,
       100.0::DOUBLE * count(DISTINCT person_source_value) / any_value(n) AS percent
FROM (SELECT *, count(*) OVER (PARTITION BY cohort) AS n FROM members) m
JOIN routed r ON r.pk = m.person_source_value AND r.concept_id <> 0
  AND datediff('day', r.start_date, m.cohort_start_date) BETWEEN 0 AND 365
LEFT JOIN concept c ON c.concept_id = r.concept_id
GROUP BY cohort, r.concept_id
"""

CONCEPT_USAGE = ROUTED_CTE + """,
facts AS (SELECT row_number() OVER () AS fact, pk, concept_id FROM routed WHERE concept_id <> 0),
beneath AS (
  SELECT ancestor_concept_id AS concept_id, descendant_concept_id AS used FROM concept_ancestor
  UNION SELECT concept_id, concept_id FROM facts
)
SELECT CAST(b.concept_id AS BIGINT) AS concept_id, any_value(c.concept_name) AS concept_name,
       any_value(c.domain_id) AS domain_id, any_value(c.standard_concept) AS standard_concept,
       count(DISTINCT fact) FILTER (b.used = b.concept_id) AS records,
       count(DISTINCT pk) FILTER (b.used = b.concept_id) AS persons,
       count(DISTINCT fact) AS tree_records, count(DISTINCT pk) AS tree_persons
FROM facts f JOIN beneath b ON b.used = f.concept_id LEFT JOIN concept c ON c.concept_id = b.concept_id
GROUP BY b.concept_id
"""

# Counts single days at risk.
INCIDENCE_RATES = ROUTED_CTE + f""",
periods AS ({OBSERVATION_PERIOD}),
seeds AS (SELECT unnest([316866, 201826]) AS seed_id),
sets AS (
  SELECT seed_id, seed_id AS concept_id FROM seeds
  UNION SELECT seed_id, d.concept_id FROM seeds JOIN concept_ancestor a ON a.ancestor_concept_id = seed_id
  JOIN concept d ON d.concept_id = a.descendant_concept_id AND d.invalid_reason IS NULL
),
first_diagnosis AS (
  SELECT seed_id, pk, min(start_date) AS diagnosed FROM routed JOIN sets USING (concept_id)
  WHERE resource_type = 'Condition' AND target_table = 'condition_occurrence' GROUP BY seed_id, pk
),
days AS (
  SELECT s.seed_id, p.person_source_value AS pk, diagnosed, CAST(unnest(generate_series(
    CAST(p.observation_period_start_date + 365 AS TIMESTAMP),
    CAST(least(p.observation_period_end_date, coalesce(diagnosed, p.observation_period_end_date)) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM periods p CROSS JOIN seeds s LEFT JOIN first_diagnosis f ON f.seed_id = s.seed_id AND f.pk = p.person_source_value
)
SELECT CAST(seed_id AS BIGINT) AS seed_id, CAST(year(day) AS INTEGER) AS year, g.gender_concept_id, count(DISTINCT pk) AS persons, count(*) AS person_days,
       count(*) FILTER (day = diagnosed) AS cases,
       count(*) FILTER (day = diagnosed) * 365250.0::DOUBLE / count(*) AS rate_per_1000_years
FROM days JOIN ({RESOLVE_GENDER}) g ON g.person_source_value = pk
GROUP BY seed_id, year(day), g.gender_concept_id
"""

TREATMENT_PATHWAYS = f"""
WITH members AS ({" UNION ALL ".join(_MEMBERS.format(*c) for c in _CHRONIC_COHORTS)}),
started AS (
  SELECT person_source_value, drug_concept_id, min(drug_era_start_date) AS first_day FROM ({DRUG_ERA}) GROUP BY ALL
),
steps AS (
  SELECT cohort, m.person_source_value, coalesce(string_agg(CAST(drug_concept_id AS VARCHAR), '>' ORDER BY first_day, drug_concept_id), '') AS pathway,
         datediff('day', any_value(cohort_start_date), min(first_day)) AS days
  FROM members m LEFT JOIN started s ON s.person_source_value = m.person_source_value
    AND first_day BETWEEN cohort_start_date AND cohort_end_date
  GROUP BY cohort, m.person_source_value
)
SELECT cohort, pathway, count(*) AS people, avg(days) AS mean_days_to_first FROM steps GROUP BY cohort, pathway
"""

MERGE_EXPORTS = f"""
WITH lines AS (
  SELECT file_name, line_no, resource_type, resource_id,
         CASE WHEN json_type(json, '$.meta.lastUpdated') = 'VARCHAR' THEN json_extract_string(json, '$.meta.lastUpdated') END AS last_updated,
         CASE WHEN resource_type IS NULL OR resource_id IS NULL THEN file_name || ':' || line_no END AS own
  FROM ({READ_NDJSON})
),
ranked AS (
  SELECT *, count(*) OVER same AS copies, row_number() OVER (same ORDER BY CASE
      WHEN regexp_full_match(last_updated, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9:]{{8}}([.][0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
      THEN TRY_CAST(last_updated AS TIMESTAMPTZ) END DESC NULLS LAST, file_name, line_no) AS place
  FROM lines WINDOW same AS (PARTITION BY resource_type, resource_id, own)
)
SELECT file_name, line_no, resource_type, resource_id, last_updated, copies FROM ranked WHERE place = 1
"""

ORACLE_SQL.update({
    "cohort_characteristics": COHORT_CHARACTERISTICS,
    "concept_usage": CONCEPT_USAGE,
    "incidence_rates": INCIDENCE_RATES,
    "treatment_pathways": TREATMENT_PATHWAYS,
    "merge_exports": MERGE_EXPORTS,
})
