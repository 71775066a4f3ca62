"""Reference SQL (DuckDB dialect) stating what each exact job returns.

Each statement runs over views named after the input tables (``actors_raw``,
``communes``, ``associations``...). They are written from the job definitions,
independently of the Spark code, and the test suite compares both engines.

Dialect notes: DuckDB's ``regexp_replace`` needs the 'g' flag to replace every
match, ``trim`` needs an explicit ' ' to strip spaces only, ``epoch_us`` gives
microseconds since 1970 of a timestamp.
"""

from __future__ import annotations

# Identifier kind and value, postcode and town of every actor row.
CLEANED_ACTORS_CTE = r"""
__p AS (
  SELECT *,
    regexp_replace(Code, '[^0-9]', '', 'g') AS __digits,
    length(regexp_extract(Code, '^[0-9]*', 0)) AS __lead,
    length(regexp_extract(Code, '^[Ww]([0-9]*)', 1)) AS __w,
    length(regexp_extract(Code, '^[Aa]([0-9]*)', 1)) AS __a,
    regexp_extract(Code, '^(MAI|ELV|AYD|TATOU|POL|PRO|DDPP|DDCSPP|HOTEL|DDSV)', 1) AS __fam,
    regexp_extract(Code, '^[A-Za-z]*[0-9]*', 0) AS __token
  FROM actors_raw
),
cleaned AS (
  SELECT * EXCLUDE (__digits, __lead, __w, __a, __fam, __token),
    CASE WHEN length(__digits) = 14 THEN 'SIRET'
         WHEN __lead >= 10 THEN 'SIRET' || CAST(least(__lead, 13) AS VARCHAR)
         WHEN __lead = 9 THEN 'SIREN'
         WHEN __lead >= 5 THEN 'SIREN' || CAST(__lead AS VARCHAR)
         WHEN __w >= 9 THEN 'RNA'
         WHEN __w >= 5 THEN 'RNA' || CAST(__w AS VARCHAR)
         WHEN __a >= 11 THEN 'NUMAGRIT'
         WHEN __fam <> '' THEN __fam
         ELSE 'N/A' END AS Code_present,
    CASE WHEN length(__digits) = 14 THEN __digits
         WHEN __lead >= 5 THEN substring(Code, 1, least(__lead, 13))
         WHEN __w >= 5 THEN substring(Code, 1, least(__w, 9) + 1)
         WHEN __a >= 11 THEN substring(Code, 1, 12)
         WHEN __fam <> '' THEN __token
         ELSE 'N/A' END AS Code_final,
    COALESCE(
      {postcode_options},
      'N/A') AS CP,
    COALESCE(
      {town_options},
      {street_options},
      'N/A') AS Ville
  FROM __p
)"""


def _postcode_option(c: str) -> str:
    m = f"regexp_extract({c}, '[0-9]{{5}}', 0)"
    return f"CASE WHEN TRY_CAST({m} AS INTEGER) > 1 THEN {m} END"


def _town_option(c: str) -> str:
    t = f"trim(regexp_extract({c}, '[^0-9]+', 0), ' ')"
    return f"CASE WHEN length({t}) >= 3 THEN {t} END"


def _street_option(c: str) -> str:
    return (f"CASE WHEN length(regexp_extract({c}, '[^0-9]+', 0)) >= 3 "
            f"THEN trim(regexp_replace({c}, '[0-9,]', '', 'g'), ' ') END")


CLEANED_ACTORS_CTE = CLEANED_ACTORS_CTE.format(
    postcode_options=",\n      ".join(_postcode_option(c) for c in
                                      ("Ville_1", "Rien3", "Code_postal", "BP", "Adresse", "Num_voie", "Rien2",
                                       "Immeuble")),
    town_options=",\n      ".join(_town_option(c) for c in ("Ville_1", "Rien3", "Code_postal", "BP")),
    street_options=",\n      ".join(_street_option(c) for c in ("Adresse", "Num_voie", "Rien2")),
)

# The gazetteer reduced to one row per commune code text.
GAZETTEER_CTE = r"""
gaz AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_commune_INSEE ORDER BY
      nom_commune_postal NULLS LAST, code_postal NULLS LAST, libelle_acheminement NULLS LAST,
      ligne_5 NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, code_departement NULLS LAST,
      nom_departement NULLS LAST, code_region NULLS LAST, nom_region NULLS LAST) AS __rn
    FROM communes) WHERE __rn = 1
)"""

# Actor rows geocoded on the reduced gazetteer by numeric equality of CP and commune code.
GEOCODED_CTE = GAZETTEER_CTE + r""",
geo AS (
  SELECT c.*, g.code_commune_INSEE AS __insee, g.nom_commune_postal AS __commune,
         g.latitude, g.longitude, g.nom_departement, g.nom_region
  FROM cleaned c LEFT JOIN gaz g ON TRY_CAST(c.CP AS DOUBLE) = TRY_CAST(g.code_commune_INSEE AS DOUBLE)
)"""

ROW_ID = "source_path, page_no, row_no, received_at"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


CLEANED = _with(CLEANED_ACTORS_CTE)
GEOCODED = _with(CLEANED_ACTORS_CTE, GEOCODED_CTE)

IDENTIFY_CODES_SQL = CLEANED + f"SELECT {ROW_ID}, Code, Code_present, Code_final FROM cleaned"

RECOVER_POSTCODE_TOWN_SQL = CLEANED + f"SELECT {ROW_ID}, CP, Ville FROM cleaned"

SIRET_CANDIDATES_SQL = f"""
WITH p AS (SELECT *, regexp_replace(Code, '[^0-9]', '', 'g') AS d,
                  length(regexp_extract(Code, '^[0-9]*', 0)) AS l FROM actors_raw)
SELECT {ROW_ID}, Code,
  CASE WHEN length(d) = 14 THEN d ELSE '' END AS SIRET_tmp,
  CASE WHEN Code IS NULL THEN NULL WHEN length(d) <> 14 AND l >= 13 THEN substring(Code, 1, 13) ELSE '' END AS SIRET13,
  CASE WHEN length(d) <> 14 AND l = 12 THEN substring(Code, 1, 12) ELSE '' END AS SIRET12,
  CASE WHEN length(d) <> 14 AND l = 11 THEN substring(Code, 1, 11) ELSE '' END AS SIRET11,
  CASE WHEN length(d) <> 14 AND l = 10 THEN substring(Code, 1, 10) ELSE '' END AS SIRET10
FROM p"""

SIREN_CANDIDATES_SQL = f"""
WITH p AS (SELECT *, length(regexp_replace(Code, '[^0-9]', '', 'g')) AS nd,
                  length(regexp_extract(Code, '^[0-9]*', 0)) AS l FROM actors_raw)
SELECT {ROW_ID}, Code,
  CASE WHEN nd <> 14 AND l = 9 THEN substring(Code, 1, 9) ELSE '' END AS SIREN_tmp,
  CASE WHEN nd <> 14 AND l = 8 THEN substring(Code, 1, 8) ELSE '' END AS SIREN8,
  CASE WHEN nd <> 14 AND l = 7 THEN substring(Code, 1, 7) ELSE '' END AS SIREN7,
  CASE WHEN nd <> 14 AND l = 6 THEN substring(Code, 1, 6) ELSE '' END AS SIREN6,
  CASE WHEN nd <> 14 AND l = 5 THEN substring(Code, 1, 5) ELSE '' END AS SIREN5
FROM p"""

RNA_CANDIDATES_SQL = f"""
WITH p AS (SELECT *, length(regexp_extract(Code, '^[Ww]([0-9]*)', 1)) AS w FROM actors_raw)
SELECT {ROW_ID}, Code,
  CASE WHEN Code IS NULL THEN NULL WHEN w >= 9 THEN substring(Code, 1, 10) ELSE '' END AS RNA,
  CASE WHEN w = 8 THEN substring(Code, 1, 9) ELSE '' END AS RNA8,
  CASE WHEN w = 7 THEN substring(Code, 1, 8) ELSE '' END AS RNA7,
  CASE WHEN w = 6 THEN substring(Code, 1, 7) ELSE '' END AS RNA6,
  CASE WHEN w = 5 THEN substring(Code, 1, 6) ELSE '' END AS RNA5
FROM p"""

NUMAGRI_CANDIDATES_SQL = f"""
WITH p AS (SELECT *, length(regexp_extract(Code, '^[Aa]([0-9]*)', 1)) AS a FROM actors_raw)
SELECT {ROW_ID}, Code,
  CASE WHEN Code IS NULL THEN NULL WHEN a >= 11 THEN substring(Code, 1, 12) ELSE '' END AS NUMAGRIT,
  CASE WHEN a >= 9 AND a < 11 THEN substring(Code, 1, 10) ELSE '' END AS NUMAGRIN
FROM p"""

OTHER_CODE_EXTRACT_SQL = f"""
WITH p AS (SELECT *,
  regexp_matches(regexp_extract(Code, '^[A-Za-z]*', 0), '^(MAI|ELV|AYD|TATOU|POL|PRO|DDPP|DDCSPP|HOTEL|DDSV)') AS cf,
  regexp_matches(regexp_extract(Type_acces, '^[A-Za-z]*', 0), '^(MAI|ELV|AYD|TATOU|POL|PRO|DDPP|DDCSPP|HOTEL|DDSV)') AS af
  FROM actors_raw)
SELECT {ROW_ID}, Code, Type_acces,
  CASE WHEN Code IS NOT NULL AND (cf OR coalesce(af, false)) THEN regexp_extract(Code, '^[A-Za-z]*[0-9]*', 0) END
    AS AUTRE_CODE
FROM p"""

PREVIEW_ROWS_SQL = CLEANED + f"""
SELECT {ROW_ID}, Code, Code_present, Code_final, CP, Ville FROM cleaned
ORDER BY source_path NULLS LAST, page_no NULLS LAST, row_no NULLS LAST, received_at NULLS LAST, Code NULLS LAST
LIMIT 10"""

COLUMN_FILL_PROFILE_SQL = """
SELECT column_name,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') = '') AS BIGINT) AS blank_rows,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') <> '') AS BIGINT) AS filled_rows
FROM (
  SELECT unnest(['Code', 'Type_acces', 'Type_acteur', 'Ville_1', 'Rien3', 'Code_postal', 'BP', 'Adresse',
                 'Num_voie', 'Rien2', 'Immeuble']) AS column_name,
         unnest([Code, Type_acces, Type_acteur, Ville_1, Rien3, Code_postal, BP, Adresse,
                 Num_voie, Rien2, Immeuble]) AS v
  FROM actors_raw)
GROUP BY column_name"""

COUNT_BY_CODE_KIND_SQL = CLEANED + """
SELECT Code_present, CAST(count(Code_final) AS BIGINT) AS count_code FROM cleaned
GROUP BY Code_present ORDER BY count_code DESC, Code_present"""

COUNT_BY_CODE_PREFIX_SQL = """
SELECT regexp_extract(Code, '^[A-Za-z]*', 0) AS Type_code, CAST(count(*) AS BIGINT) AS count_code
FROM actors_raw GROUP BY 1 ORDER BY count_code DESC, Type_code NULLS LAST"""

ACTOR_TYPE_BY_CODE_KIND_SQL = CLEANED + """
SELECT upper(trim(Type_acteur, ' ')) AS actor_type, Code_present, CAST(count(*) AS BIGINT) AS n_rows
FROM cleaned GROUP BY 1, 2"""

DAILY_INTAKE_COUNTS_SQL = CLEANED + """
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS DATE) AS day,
       Code_present, CAST(count(*) AS BIGINT) AS n_rows
FROM cleaned GROUP BY 1, 2"""

LIST_FILE_SUMMARY_SQL = CLEANED + """
SELECT source_path, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT page_no) AS BIGINT) AS n_pages,
  CAST(count(*) FILTER (WHERE Code_present <> 'N/A') AS BIGINT) AS identified_rows,
  CAST(count(*) FILTER (WHERE CP <> 'N/A') AS BIGINT) AS postcode_rows,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM cleaned GROUP BY source_path"""

LATE_LIST_ROWS_SQL = """
WITH d AS (SELECT source_path,
  epoch_us(received_at) - CAST(list_date - DATE '1970-01-01' AS BIGINT) * 86400000000 AS us FROM actors_raw)
SELECT source_path, CAST(count(*) FILTER (WHERE us > 30 * 86400000000) AS BIGINT) AS late_rows,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(max(floor(us / 86400000000)) AS BIGINT) AS max_delay_days
FROM d GROUP BY source_path HAVING count(*) FILTER (WHERE us > 30 * 86400000000) > 0"""

REPEATED_ACTOR_CODES_SQL = CLEANED + """
SELECT Code_final, Code_present, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT source_path) AS BIGINT) AS n_files
FROM cleaned WHERE Code_final <> 'N/A' GROUP BY 1, 2 HAVING count(*) >= 2"""

DEDUPE_ACTOR_ROWS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM actors_raw GROUP BY ALL"""

ACTOR_LIST_CHANGES_SQL = """
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY source_path, page_no, row_no ORDER BY received_at, Code NULLS LAST) AS rf,
    row_number() OVER (PARTITION BY source_path, page_no, row_no ORDER BY received_at DESC, Code NULLS LAST) AS rl
  FROM actors_raw),
g AS (
  SELECT source_path, page_no, row_no, CAST(count(*) AS BIGINT) AS deliveries,
    min(received_at) AS first_received, max(received_at) AS last_received,
    count(DISTINCT Code) + max(CASE WHEN Code IS NULL THEN 1 ELSE 0 END) AS n_codes,
    max(CASE WHEN rf = 1 THEN Code END) AS first_code, max(CASE WHEN rl = 1 THEN Code END) AS last_code
  FROM r GROUP BY source_path, page_no, row_no)
SELECT source_path, page_no, row_no, first_code, last_code, deliveries, first_received, last_received
FROM g WHERE n_codes >= 2"""

DEDUPE_COMMUNES_SQL = _with(GAZETTEER_CTE) + "SELECT * FROM gaz"

GEOCODE_ACTORS_SQL = GEOCODED + f"""
SELECT {ROW_ID}, Code_final, Code_present, CP, Ville, latitude, longitude, nom_departement, nom_region FROM geo"""

GEOCODE_BY_POSTAL_CODE_SQL = CLEANED + r"""
, gaz AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_postal ORDER BY
      code_commune_INSEE NULLS LAST, nom_commune_postal NULLS LAST, libelle_acheminement NULLS LAST,
      ligne_5 NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, code_departement NULLS LAST,
      nom_departement NULLS LAST, code_region NULLS LAST, nom_region NULLS LAST) AS __rn
    FROM communes) WHERE __rn = 1)
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, c.Code_present, c.CP, c.Ville,
       g.latitude, g.longitude, g.nom_departement, g.nom_region
FROM cleaned c LEFT JOIN gaz g ON TRY_CAST(c.CP AS DOUBLE) = TRY_CAST(g.code_postal AS DOUBLE)"""

COUNT_BY_DEPARTMENT_SQL = GEOCODED + """
SELECT nom_departement, CAST(count(Code_final) AS BIGINT) AS count_code FROM geo
GROUP BY nom_departement ORDER BY count_code DESC, nom_departement NULLS LAST"""

TOP_DEPARTMENTS_SQL = COUNT_BY_DEPARTMENT_SQL + " LIMIT 30"

COUNT_DEPARTMENTS_SQL = GEOCODED + """
SELECT CAST(count(DISTINCT nom_departement) + max(CASE WHEN nom_departement IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS n_departments FROM geo"""

REGION_COUNTS_SQL = GEOCODED + """
SELECT nom_region, CAST(count(*) AS BIGINT) AS count_code FROM geo GROUP BY nom_region"""

DEPARTMENT_KIND_COUNTS_SQL = GEOCODED + """
SELECT nom_departement, Code_present, CAST(count(*) AS BIGINT) AS n_rows FROM geo GROUP BY 1, 2"""

DEPARTMENT_COUNTS_BY_LIST_SQL = GEOCODED + """
SELECT source_path, nom_departement, CAST(count(*) AS BIGINT) AS n_rows FROM geo GROUP BY 1, 2"""

COMMUNE_ACTOR_COUNTS_SQL = GEOCODED + """
SELECT __insee AS code_commune_INSEE, __commune AS nom_commune_postal, nom_departement,
       CAST(count(*) AS BIGINT) AS n_rows
FROM geo WHERE __insee IS NOT NULL GROUP BY 1, 2, 3"""

DISTINCT_ACTORS_BY_DEPARTMENT_SQL = GEOCODED + """
SELECT nom_departement, CAST(count(DISTINCT CASE WHEN Code_final <> 'N/A' THEN Code_final END) AS BIGINT) AS n_codes
FROM geo GROUP BY nom_departement"""

UNMATCHED_POSTCODES_SQL = CLEANED + """
SELECT CP, CAST(count(*) AS BIGINT) AS n_rows FROM cleaned c
WHERE CP <> 'N/A' AND NOT EXISTS (
  SELECT 1 FROM communes g WHERE TRY_CAST(g.code_commune_INSEE AS DOUBLE) = TRY_CAST(c.CP AS DOUBLE))
GROUP BY CP"""

FILTER_NUMERIC_CODE_SQL = CLEANED + """
SELECT 'actor' AS side, CP AS code FROM cleaned WHERE TRY_CAST(CP AS DOUBLE) = 62302
UNION ALL
SELECT 'commune' AS side, code_commune_INSEE AS code FROM communes
WHERE TRY_CAST(code_commune_INSEE AS DOUBLE) = 62302"""

COMMUNE_CODE_CONFLICTS_SQL = """
SELECT code_commune_INSEE, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (latitude, longitude)) AS BIGINT) AS n_coordinates
FROM communes GROUP BY code_commune_INSEE HAVING count(DISTINCT (latitude, longitude)) >= 2"""

REGISTRY_CHECK_ALL_SQL = CLEANED + f"""
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_present, c.Code_final,
       a.id, a.date_disso, CASE WHEN a.id IS NOT NULL THEN 'OUI' END AS rna_bdd,
       u.siren, CASE WHEN u.siren IS NOT NULL THEN 'OUI' END AS siren_bdd,
       e.siret, CASE WHEN e.siret IS NOT NULL THEN 'OUI' END AS siret_bdd
FROM cleaned c
LEFT JOIN associations a ON upper(c.Code_final) = upper(a.id)
LEFT JOIN legal_units u ON upper(c.Code_final) = upper(u.siren)
LEFT JOIN establishments e ON upper(c.Code_final) = upper(e.siret)"""

END_TO_END_ENRICHMENT_SQL = GEOCODED + """
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_present, c.Code_final, c.CP, c.Ville,
       a.id, a.date_disso, CASE WHEN a.id IS NOT NULL THEN 'OUI' END AS rna_bdd,
       CASE WHEN u.siren IS NOT NULL THEN 'OUI' END AS siren_bdd,
       CASE WHEN e.siret IS NOT NULL THEN 'OUI' END AS siret_bdd,
       c.latitude, c.longitude, c.nom_departement, c.nom_region
FROM geo c
LEFT JOIN associations a ON upper(c.Code_final) = upper(a.id)
LEFT JOIN legal_units u ON upper(c.Code_final) = upper(u.siren)
LEFT JOIN establishments e ON upper(c.Code_final) = upper(e.siret)"""

SIRET_ADDRESS_LOOKUP_SQL = CLEANED + """
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, c.Type_acteur, e.siret,
  e.numeroVoieEtablissement, e.typeVoieEtablissement, e.libelleVoieEtablissement,
  e.codePostalEtablissement AS CP, e.libelleCommuneEtablissement AS Ville,
  e.numeroVoieEtablissement || ' ' || e.typeVoieEtablissement || ' ' || e.libelleVoieEtablissement AS Adresse_complete,
  CASE WHEN (e.numeroVoieEtablissement || ' ' || e.typeVoieEtablissement || ' ' || e.libelleVoieEtablissement) <> ''
       THEN 'OUI' END AS Adresse_presente
FROM cleaned c LEFT JOIN establishments e ON upper(c.Code_final) = upper(e.siret)
WHERE c.Code_present = 'SIRET'"""

SIREN_CHECK_SQL = CLEANED + """
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, c.Type_acteur, c.CP AS CP_actor,
       u.siren, CASE WHEN u.siren IS NOT NULL THEN 'OUI' END AS siren_bdd
FROM cleaned c LEFT JOIN legal_units u ON upper(c.Code_final) = upper(u.siren)
WHERE c.Code_present = 'SIREN'"""

SIREN_SITES_SQL = CLEANED + """
, j AS (
  SELECT c.Code_final, e.codePostalEtablissement AS CP, c.Type_acteur, c.CP AS CP_actor, e.siren, e.siret,
    e.numeroVoieEtablissement, e.typeVoieEtablissement, e.libelleVoieEtablissement,
    e.libelleCommuneEtablissement AS Ville,
    e.numeroVoieEtablissement || ' ' || e.typeVoieEtablissement || ' ' || e.libelleVoieEtablissement
      AS Adresse_complete
  FROM cleaned c LEFT JOIN establishments e ON c.Code_final = e.siren
  WHERE c.Code_present = 'SIREN'),
k AS (SELECT *, CASE WHEN Adresse_complete <> '' THEN 'OUI' END AS Adresse_presente FROM j)
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Code_final, CP ORDER BY Type_acteur NULLS LAST,
    CP_actor NULLS LAST, siren NULLS LAST, siret NULLS LAST, numeroVoieEtablissement NULLS LAST,
    typeVoieEtablissement NULLS LAST, libelleVoieEtablissement NULLS LAST, Ville NULLS LAST,
    Adresse_complete NULLS LAST, Adresse_presente NULLS LAST) AS __rn FROM k)
WHERE __rn = 1"""

JOIN_SIREN_POSTCODE_SQL = CLEANED + """
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, c.CP AS CP_actor, e.siret,
       e.codePostalEtablissement
FROM cleaned c LEFT JOIN establishments e ON c.Code_final = e.siren AND c.CP = e.codePostalEtablissement
WHERE c.Code_present = 'SIREN'"""

_HISTORY = ("h.date_disso, h.adrs_codepostal, h.adrs_libcommune, h.adrg_complemid, h.adrg_complemgeo, "
            "h.adrg_libvoie, h.adrg_distrib")

DISSOLUTION_LOOKUP_SQL = CLEANED + f"""
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, c.Code_present, c.CP, c.Ville, {_HISTORY}
FROM cleaned c LEFT JOIN registry_history h ON upper(c.Code_final) = upper(h.id)
WHERE c.Code_present LIKE 'SIR%'"""

ASSOCIATION_DISSOLUTION_LOOKUP_SQL = CLEANED + f"""
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, c.Code_present, c.CP, c.Ville, {_HISTORY}
FROM cleaned c LEFT JOIN associations h ON upper(c.Code_final) = upper(h.id)
WHERE c.Code_present LIKE 'RNA%'"""

FILTER_NO_DISSOLUTION_SQL = CLEANED + """
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, a.id,
       CASE WHEN a.id IS NOT NULL THEN 'OUI' END AS rna_bdd
FROM cleaned c LEFT JOIN associations a ON upper(c.Code_final) = upper(a.id)
WHERE a.date_disso IS NULL"""

ACTOR_REGISTRY_NAMES_SQL = CLEANED + """
, names AS (
  SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_present, c.Code_final,
         'associations' AS registry, a.titre AS registry_name, c.__rid
  FROM (SELECT *, row_number() OVER () AS __rid FROM cleaned) c
  JOIN associations a ON c.Code_present LIKE 'RNA%' AND upper(a.id) = upper(c.Code_final)
  UNION ALL
  SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_present, c.Code_final,
         'legal_units', u.denominationUniteLegale, c.__rid
  FROM (SELECT *, row_number() OVER () AS __rid FROM cleaned) c
  JOIN legal_units u ON (c.Code_present = 'SIREN' AND u.siren = c.Code_final)
                     OR (c.Code_present = 'SIRET' AND u.siren = substring(c.Code_final, 1, 9)))
SELECT source_path, page_no, row_no, received_at, Code_present, Code_final, registry, registry_name FROM names
UNION ALL
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_present, c.Code_final, NULL, NULL
FROM (SELECT *, row_number() OVER () AS __rid FROM cleaned) c
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.__rid = c.__rid)"""

ACTOR_VS_REGISTRY_POSTCODE_SQL = CLEANED + """
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, c.CP, e.codePostalEtablissement
FROM cleaned c JOIN establishments e ON upper(c.Code_final) = upper(e.siret)
WHERE c.Code_present = 'SIRET' AND c.CP <> 'N/A'
  AND (e.codePostalEtablissement IS NULL OR e.codePostalEtablissement <> c.CP)"""

CLOSED_SITE_ACTORS_SQL = CLEANED + """
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_final, e.dateDernierTraitementEtablissement
FROM cleaned c JOIN establishments e ON upper(c.Code_final) = upper(e.siret)
WHERE c.Code_present = 'SIRET' AND e.etatAdministratifEtablissement = 'F'"""

CEASED_UNIT_ACTORS_SQL = CLEANED + """
SELECT c.source_path, c.page_no, c.row_no, c.received_at, c.Code_present, c.Code_final, c.unit,
       u.denominationUniteLegale
FROM (SELECT *, CASE WHEN Code_present = 'SIREN' THEN Code_final ELSE substring(Code_final, 1, 9) END AS unit
      FROM cleaned WHERE Code_present IN ('SIREN', 'SIRET')) c
JOIN legal_units u ON u.siren = c.unit
WHERE u.etatAdministratifUniteLegale = 'C'"""

SIRET_UNIT_CHECK_SQL = CLEANED + """
SELECT source_path, page_no, row_no, received_at, Code_final, substring(Code_final, 1, 9) AS unit,
  EXISTS (SELECT 1 FROM establishments e WHERE e.siret = c.Code_final) AS site_found,
  EXISTS (SELECT 1 FROM legal_units u WHERE u.siren = substring(c.Code_final, 1, 9)) AS unit_found
FROM cleaned c WHERE Code_present = 'SIRET'"""

SITES_PER_ACTOR_SIREN_SQL = CLEANED + """
SELECT s.Code_final, CAST(count(e.siret) AS BIGINT) AS n_sites,
  CAST(count(*) FILTER (WHERE e.etatAdministratifEtablissement = 'A') AS BIGINT) AS n_open,
  CAST(count(DISTINCT e.codePostalEtablissement) AS BIGINT) AS n_postcodes
FROM (SELECT DISTINCT Code_final FROM cleaned WHERE Code_present = 'SIREN') s
LEFT JOIN establishments e ON e.siren = s.Code_final
GROUP BY s.Code_final"""

_FOUND = """
  EXISTS (SELECT 1 FROM associations a WHERE upper(a.id) = upper(c.Code_final)) AS rna_f,
  EXISTS (SELECT 1 FROM legal_units u WHERE upper(u.siren) = upper(c.Code_final)) AS siren_f,
  EXISTS (SELECT 1 FROM establishments e WHERE upper(e.siret) = upper(c.Code_final)) AS siret_f"""

REGISTRY_MATCH_RATES_SQL = CLEANED + f"""
, f AS (SELECT c.Code_present, {_FOUND} FROM cleaned c)
SELECT Code_present, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE rna_f) AS BIGINT) AS rna_rows,
  CAST(count(*) FILTER (WHERE siren_f) AS BIGINT) AS siren_rows,
  CAST(count(*) FILTER (WHERE siret_f) AS BIGINT) AS siret_rows,
  CAST(count(*) FILTER (WHERE rna_f OR siren_f OR siret_f) AS BIGINT) AS any_rows
FROM f GROUP BY Code_present"""

REGISTRY_HIT_BY_DEPARTMENT_SQL = GEOCODED + f"""
, f AS (SELECT c.nom_departement, {_FOUND} FROM geo c)
SELECT nom_departement, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE rna_f OR siren_f OR siret_f) AS BIGINT) AS found_rows
FROM f GROUP BY nom_departement"""

DISSOLVED_ACTORS_BY_DEPARTMENT_SQL = GEOCODED + """
, f AS (SELECT c.nom_departement, EXISTS (SELECT 1 FROM associations a
          WHERE upper(a.id) = upper(c.Code_final) AND a.date_disso IS NOT NULL) AS d
        FROM geo c WHERE c.Code_present LIKE 'RNA%')
SELECT nom_departement, CAST(count(*) FILTER (WHERE d) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_actor_rows
FROM f GROUP BY nom_departement"""

REGISTRY_KEY_DUPLICATES_SQL = """
SELECT 'associations' AS registry, upper(id) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM associations
  WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'legal_units', siren, count(*) FROM legal_units WHERE siren IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'establishments', siret, count(*) FROM establishments WHERE siret IS NOT NULL
  GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'registry_history', upper(id), count(*) FROM registry_history WHERE id IS NOT NULL
  GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'communes', code_commune_INSEE, count(*) FROM communes WHERE code_commune_INSEE IS NOT NULL
  GROUP BY 2 HAVING count(*) >= 2"""

JOIN_ROW_AUDIT_SQL = GEOCODED + """
, a AS (SELECT c.Code_final, a.id, a.date_disso FROM cleaned c LEFT JOIN associations a
        ON upper(c.Code_final) = upper(a.id)),
u AS (SELECT u.siren FROM cleaned c LEFT JOIN legal_units u ON upper(c.Code_final) = upper(u.siren)),
e AS (SELECT e.siret FROM cleaned c LEFT JOIN establishments e ON upper(c.Code_final) = upper(e.siret)),
s AS (SELECT e.siret FROM cleaned c LEFT JOIN establishments e ON upper(c.Code_final) = upper(e.siret)
      WHERE c.Code_present = 'SIRET'),
h AS (SELECT h.id, h.date_disso FROM cleaned c LEFT JOIN registry_history h ON upper(c.Code_final) = upper(h.id)
      WHERE c.Code_present LIKE 'SIR%')
SELECT 'association' AS lookup, (SELECT count(*) FROM cleaned) AS rows_in, count(*) AS rows_out,
       count(id) AS matched_rows, count(date_disso) AS dated_rows FROM a
UNION ALL SELECT 'legal_unit', (SELECT count(*) FROM cleaned), count(*), count(siren), NULL FROM u
UNION ALL SELECT 'establishment', (SELECT count(*) FROM cleaned), count(*), count(siret), NULL FROM e
UNION ALL SELECT 'establishment_address', (SELECT count(*) FROM cleaned WHERE Code_present = 'SIRET'),
       count(*), count(siret), NULL FROM s
UNION ALL SELECT 'commune', (SELECT count(*) FROM cleaned), count(*), count(__insee), NULL FROM geo
UNION ALL SELECT 'registry_history', (SELECT count(*) FROM cleaned WHERE Code_present LIKE 'SIR%'),
       count(*), count(id), count(date_disso) FROM h"""

_HEADER = "['CODE', 'TYPE_ACCES', 'TYPE_ACTEUR', 'VILLE_1', 'RIEN3', 'CODE_POSTAL', 'BP', 'ADRESSE', " \
          "'NUM_VOIE', 'RIEN2', 'IMMEUBLE']"

EXTRACTED_CTE = f"""
x AS (
  SELECT *, list_transform(cells, lambda c: upper(trim(c, ' '))) = {_HEADER} AS is_header,
         len(list_filter(cells, lambda c: c IS NOT NULL AND trim(c, ' ') <> '')) = 0 AS is_blank
  FROM extracted_cells)"""

PDF_TABLE_INGEST_SQL = _with(EXTRACTED_CTE) + """
SELECT source_path, page_no, row_no, extracted_at, CAST(len(cells) AS INTEGER) AS n_cells,
  cells[1] AS Code, cells[2] AS Type_acces, cells[3] AS Type_acteur, cells[4] AS Ville_1, cells[5] AS Rien3,
  cells[6] AS Code_postal, cells[7] AS BP, cells[8] AS Adresse, cells[9] AS Num_voie, cells[10] AS Rien2,
  cells[11] AS Immeuble
FROM x WHERE NOT coalesce(is_header, false) AND NOT is_blank"""

QUARANTINE_EXTRACTION_ROWS_SQL = _with(EXTRACTED_CTE) + """
SELECT * FROM (
  SELECT source_path, page_no, row_no, CAST(len(cells) AS INTEGER) AS n_cells,
    CASE WHEN is_blank THEN 'blank' WHEN len(cells) < 11 THEN 'short' WHEN len(cells) > 11 THEN 'long' END AS reason
  FROM x WHERE NOT coalesce(is_header, false))
WHERE reason IS NOT NULL"""


CLEAN_ACTOR_LIST_SQL = CLEANED.replace("FROM actors_raw", """FROM (
  SELECT *,
    CASE WHEN length(regexp_replace(Code, '[^0-9]', '', 'g')) = 14 THEN regexp_replace(Code, '[^0-9]', '', 'g')
         ELSE '' END AS SIRET_tmp,
    CASE WHEN Code IS NULL THEN NULL
         WHEN length(regexp_replace(Code, '[^0-9]', '', 'g')) <> 14 AND length(regexp_extract(Code, '^[0-9]*', 0)) >= 13
         THEN substring(Code, 1, 13) ELSE '' END AS SIRET13,
    {siret_rest},
    {siren},
    CASE WHEN Code IS NULL THEN NULL WHEN length(regexp_extract(Code, '^[Ww]([0-9]*)', 1)) >= 9
         THEN substring(Code, 1, 10) ELSE '' END AS RNA,
    {rna_rest},
    CASE WHEN Code IS NULL THEN NULL WHEN length(regexp_extract(Code, '^[Aa]([0-9]*)', 1)) >= 11
         THEN substring(Code, 1, 12) ELSE '' END AS NUMAGRIT,
    CASE WHEN length(regexp_extract(Code, '^[Aa]([0-9]*)', 1)) IN (9, 10) THEN substring(Code, 1, 10) ELSE '' END
      AS NUMAGRIN,
    CASE WHEN Code IS NOT NULL AND (
           regexp_matches(regexp_extract(Code, '^[A-Za-z]*', 0), '^(MAI|ELV|AYD|TATOU|POL|PRO|DDPP|DDCSPP|HOTEL|DDSV)')
           OR coalesce(regexp_matches(regexp_extract(Type_acces, '^[A-Za-z]*', 0),
                                      '^(MAI|ELV|AYD|TATOU|POL|PRO|DDPP|DDCSPP|HOTEL|DDSV)'), false))
         THEN regexp_extract(Code, '^[A-Za-z]*[0-9]*', 0) END AS AUTRE_CODE
  FROM actors_raw)""".format(
    siret_rest=",\n    ".join(
        f"CASE WHEN length(regexp_replace(Code, '[^0-9]', '', 'g')) <> 14 AND "
        f"length(regexp_extract(Code, '^[0-9]*', 0)) = {n} THEN substring(Code, 1, {n}) ELSE '' END AS SIRET{n}"
        for n in (12, 11, 10)),
    siren=",\n    ".join(
        f"CASE WHEN length(regexp_replace(Code, '[^0-9]', '', 'g')) <> 14 AND "
        f"length(regexp_extract(Code, '^[0-9]*', 0)) = {n} THEN substring(Code, 1, {n}) ELSE '' END AS {name}"
        for n, name in ((9, "SIREN_tmp"), (8, "SIREN8"), (7, "SIREN7"), (6, "SIREN6"), (5, "SIREN5"))),
    rna_rest=",\n    ".join(
        f"CASE WHEN length(regexp_extract(Code, '^[Ww]([0-9]*)', 1)) = {n} THEN substring(Code, 1, {n + 1}) "
        f"ELSE '' END AS RNA{n}" for n in (8, 7, 6, 5)),
)) + """
SELECT source_path, page_no, row_no, list_date, received_at, Code, Type_acces, Type_acteur, Ville_1, Rien3,
  Code_postal, BP, Adresse, Num_voie, Rien2, Immeuble, SIRET_tmp, SIRET13, SIRET12, SIRET11, SIRET10,
  SIREN_tmp, SIREN8, SIREN7, SIREN6, SIREN5, RNA, RNA8, RNA7, RNA6, RNA5, NUMAGRIT, NUMAGRIN, AUTRE_CODE,
  Code_present, Code_final, CP, Ville
FROM cleaned"""

EXPORT_SINGLE_CSV_SQL = CLEANED + """
SELECT NULLIF(trim(Code_final, ' '), '') AS Code_final, NULLIF(trim(Code_present, ' '), '') AS Code_present,
       NULLIF(trim(CP, ' '), '') AS CP, NULLIF(trim(Ville, ' '), '') AS Ville
FROM cleaned"""

LOAD_REGISTRY_SNAPSHOT_SQL = """
SELECT siren, siret, numeroVoieEtablissement, typeVoieEtablissement, libelleVoieEtablissement,
       codePostalEtablissement, libelleCommuneEtablissement
FROM establishments"""

MERGE_ACTOR_SOURCES_SQL = CLEANED.replace("FROM actors_raw", """FROM (
  SELECT 'csv' AS origin, source_path, page_no, row_no, received_at AS arrived_at, Code, Type_acces, Type_acteur,
         Ville_1, Rien3, Code_postal, BP, Adresse, Num_voie, Rien2, Immeuble FROM actors_raw
  UNION ALL
  SELECT 'pdf', source_path, page_no, row_no, extracted_at, Code, Type_acces, Type_acteur,
         Ville_1, Rien3, Code_postal, BP, Adresse, Num_voie, Rien2, Immeuble
  FROM (""" + PDF_TABLE_INGEST_SQL.replace("WITH x AS", "WITH xx AS").replace("FROM x ", "FROM xx ") + """))""") + """
SELECT origin, source_path, page_no, row_no, arrived_at, Code_present, Code_final, CP, Ville FROM cleaned"""

INCREMENTAL_CLEAN_UPSERT_SQL = CLEANED + """
SELECT source_path, page_no, row_no, received_at, Code, Code_present, Code_final, CP, Ville, deliveries
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY source_path, page_no, row_no ORDER BY received_at DESC,
      list_date NULLS LAST, Code NULLS LAST, Type_acces NULLS LAST, Type_acteur NULLS LAST, Ville_1 NULLS LAST,
      Rien3 NULLS LAST, Code_postal NULLS LAST, BP NULLS LAST, Adresse NULLS LAST, Num_voie NULLS LAST,
      Rien2 NULLS LAST, Immeuble NULLS LAST) AS __rn,
    CAST(count(*) OVER (PARTITION BY source_path, page_no, row_no) AS BIGINT) AS deliveries
  FROM cleaned)
WHERE __rn = 1"""

STREAM_LIST_DAY_COUNTS_SQL = CLEANED + """
SELECT list_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Code_present <> 'N/A') AS BIGINT) AS identified_rows
FROM cleaned
WHERE epoch_us(received_at) - CAST(list_date - DATE '1970-01-01' AS BIGINT) * 86400000000 <= 30 * 86400000000
GROUP BY list_date"""

GEOCODE_DEPARTMENT_MISMATCH_SQL = CLEANED + """
, gaz AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_commune_INSEE ORDER BY
      nom_commune_postal NULLS LAST, code_postal NULLS LAST, libelle_acheminement NULLS LAST,
      ligne_5 NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, code_departement NULLS LAST,
      nom_departement NULLS LAST, code_region NULLS LAST, nom_region NULLS LAST) AS __rn
    FROM communes) WHERE __rn = 1)
SELECT g.nom_departement, CAST(count(*) AS BIGINT) AS matched_rows,
  CAST(count(*) FILTER (WHERE NOT coalesce(starts_with(c.CP, g.code_departement), false)) AS BIGINT)
    AS mismatched_rows
FROM cleaned c JOIN gaz g ON TRY_CAST(c.CP AS DOUBLE) = TRY_CAST(g.code_commune_INSEE AS DOUBLE)
GROUP BY g.nom_departement"""

REGISTRY_COVERAGE_BY_LIST_SQL = CLEANED + f"""
, f AS (SELECT c.source_path, c.Code_present, {_FOUND} FROM cleaned c)
SELECT source_path, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE Code_present <> 'N/A') AS BIGINT) AS identified_rows,
  CAST(count(*) FILTER (WHERE rna_f OR siren_f OR siret_f) AS BIGINT) AS found_rows
FROM f GROUP BY source_path"""

TRUNCATED_CODE_CANDIDATES_SQL = CLEANED + """
, codes AS (
  SELECT Code_final, Code_present, CAST(count(*) AS BIGINT) AS n_rows FROM cleaned
  WHERE regexp_matches(Code_present, '^(SIRET1[0-3]|SIREN[5-8])$') GROUP BY 1, 2),
found AS (
  SELECT DISTINCT c.Code_final, c.Code_present, e.siret AS candidate, c.n_rows
  FROM codes c JOIN establishments e
    ON c.Code_present LIKE 'SIRET%' AND length(e.siret) > length(c.Code_final)
   AND starts_with(e.siret, c.Code_final)
  UNION
  SELECT DISTINCT c.Code_final, c.Code_present, u.siren, c.n_rows
  FROM codes c JOIN legal_units u
    ON c.Code_present LIKE 'SIREN%' AND length(u.siren) > length(c.Code_final)
   AND starts_with(u.siren, c.Code_final))
SELECT Code_final, Code_present, candidate, n_rows,
       CAST(count(*) OVER (PARTITION BY Code_final, Code_present) AS BIGINT) AS n_candidates
FROM found"""

# Every listed organisation with its registry entry.
ACTOR_DIRECTORY_SQL = CLEANED + """,
listed AS (
  SELECT Code_present = 'RNA' AS club, CASE WHEN Code_present = 'RNA' THEN upper(Code_final) ELSE left(Code_final, 9) END AS organisation,
         count(*) AS n_rows, count(DISTINCT source_path) AS n_lists, min(list_date) AS first_listed, max(list_date) AS last_listed
  FROM cleaned WHERE Code_present IN ('SIRET', 'SIREN', 'RNA') GROUP BY 1, 2),
clubs AS (
  SELECT * FROM associations QUALIFY row_number() OVER (PARTITION BY upper(id) ORDER BY id, id_ex NULLS LAST, siret NULLS LAST,
    date_creat NULLS LAST, date_disso NULLS LAST, titre NULLS LAST, objet NULLS LAST, position NULLS LAST, adrs_codepostal NULLS LAST,
    adrs_libcommune NULLS LAST, adrg_complemid NULLS LAST, adrg_complemgeo NULLS LAST, adrg_libvoie NULLS LAST, adrg_distrib NULLS LAST) = 1),
seats AS (
  SELECT * FROM establishments WHERE etablissementSiege = 'true' QUALIFY row_number() OVER (PARTITION BY siren ORDER BY siret) = 1)
SELECT organisation, CASE WHEN club THEN titre ELSE denominationUniteLegale END AS registered_name,
  CASE WHEN club THEN CASE WHEN c.id IS NOT NULL THEN c.date_disso IS NULL END ELSE etatAdministratifUniteLegale = 'A' END AS active,
  CASE WHEN club THEN adrs_codepostal ELSE codePostalEtablissement END AS postcode,
  CASE WHEN club THEN adrs_libcommune ELSE libelleCommuneEtablissement END AS town, n_rows, n_lists, first_listed, last_listed
FROM listed LEFT JOIN clubs c ON club AND upper(c.id) = organisation LEFT JOIN legal_units u ON NOT club AND u.siren = organisation
LEFT JOIN seats s ON NOT club AND s.siren = organisation"""

# State of each identified organisation on the day of its list.
STATUS_WHEN_LISTED_SQL = CLEANED + f""",
dated AS (
  SELECT upper(siret) AS k, dateCreationEtablissement AS d, 0 AS closing FROM establishments
  UNION ALL SELECT upper(siret), dateDernierTraitementEtablissement, 1 FROM establishments WHERE etatAdministratifEtablissement = 'F'
  UNION ALL SELECT upper(siren), dateCreationUniteLegale, 0 FROM legal_units
  UNION ALL SELECT upper(siren), dateDernierTraitementUniteLegale, 1 FROM legal_units WHERE etatAdministratifUniteLegale = 'C'
  UNION ALL SELECT upper(id), date_creat, 0 FROM associations
  UNION ALL SELECT upper(id), date_disso, 1 FROM associations
  UNION ALL SELECT upper(id), date_disso, 1 FROM registry_history),
events AS (
  SELECT k, TRY_CAST(left(d, 10) AS DATE) AS day, closing FROM dated
  WHERE regexp_full_match(left(d, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND left(d, 10) <> '0001-01-01'),
numbered AS (
  SELECT *, row_number() OVER () AS n FROM cleaned WHERE Code_present IN ('SIRET', 'SIREN', 'RNA')),
past AS (
  SELECT n, day, closing FROM numbered JOIN events ON k = upper(Code_final) AND day <= list_date
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY day DESC, closing DESC) = 1),
earliest AS (
  SELECT k, closing FROM events WHERE day IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY day, closing) = 1)
SELECT {ROW_ID}, list_date, Code_present, Code_final, past.day AS event_date,
  CASE past.closing WHEN 0 THEN 'active' WHEN 1 THEN 'closed' ELSE CASE earliest.closing WHEN 0 THEN 'not created' WHEN 1 THEN 'active' END END AS status
FROM numbered LEFT JOIN past USING (n) LEFT JOIN earliest ON earliest.k = upper(Code_final)"""

# The nearest commune with a pound, comparing all pairs.
NEAREST_POUND_BY_COMMUNE_SQL = _with(CLEANED_ACTORS_CTE, GAZETTEER_CTE) + """,
places AS (
  SELECT code_commune_INSEE AS id, nom_commune_postal, TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) AS lat,
         TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) AS lon FROM gaz),
served AS (
  SELECT * FROM places WHERE lat IS NOT NULL AND lon IS NOT NULL AND TRY_CAST(id AS DOUBLE) IN (
    SELECT TRY_CAST(CP AS DOUBLE) FROM cleaned WHERE upper(trim(Type_acteur, ' ')) = 'FOURRIERE' AND TRY_CAST(CP AS DOUBLE) IS NOT NULL)),
pairs AS (
  SELECT p.id, s.id AS nearest_code, CASE WHEN p.id = s.id THEN 0 ELSE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - p.lat) / 2), 2)
    + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) END AS distance_km
  FROM places p, served s WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY p.id <> s.id, distance_km, s.id) = 1)
SELECT places.id AS code_commune_INSEE, nom_commune_postal, nearest_code, distance_km FROM places LEFT JOIN pairs USING (id)"""

# Town names as they are compared.
def _plain(c: str) -> str:
    return f"trim(regexp_replace(strip_accents(upper({c})), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'), ' ')"


# The commune of each town name, comparing all pairs of names.
LOCATE_BY_TOWN_SQL = CLEANED + f""",
named AS (
  SELECT DISTINCT lpad(code_commune_INSEE, 5, '0') AS code, regexp_replace({_plain('n')}, '(^| )CEDEX$', '') AS name
  FROM (SELECT code_commune_INSEE, unnest([nom_commune_postal, libelle_acheminement]) AS n FROM communes) WHERE n IS NOT NULL),
towns AS (
  SELECT DISTINCT CP, Ville, regexp_replace({_plain('Ville')}, '(^| )CEDEX$', '') AS town FROM cleaned WHERE Ville <> 'N/A'),
near AS (
  SELECT CP, Ville, code, min(levenshtein(town, name)) AS distance FROM towns, named
  WHERE town <> '' AND name <> '' AND abs(length(town) - length(name)) <= 2 AND levenshtein(town, name) <= 2 GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CP = code OR EXISTS (SELECT 1 FROM communes c WHERE lpad(c.code_commune_INSEE, 5, '0') = code AND c.code_postal = CP) AS own FROM near),
best AS (
  SELECT * FROM ranked QUALIFY rank() OVER (PARTITION BY CP, Ville ORDER BY own DESC, distance) = 1),
found AS (
  SELECT CP, Ville, count(*) AS n_communes, min(distance) AS distance, min(code) AS code FROM best GROUP BY 1, 2)
SELECT {ROW_ID}, CP, Ville, coalesce(n_communes, 0) AS n_communes, CAST(distance AS INTEGER) AS distance,
  CASE WHEN n_communes = 1 THEN found.code END AS code_commune_INSEE
FROM cleaned LEFT JOIN found USING (CP, Ville)"""

# Establishments at the address of rows that no registry knows.
IDENTIFY_BY_ADDRESS_SQL = CLEANED + f""",
unknown AS (
  SELECT *, row_number() OVER () AS n, {_plain('Adresse')} AS a FROM cleaned
  WHERE upper(Code_final) NOT IN (SELECT upper(id) FROM associations) AND upper(Code_final) NOT IN (SELECT upper(siren) FROM legal_units)
    AND upper(Code_final) NOT IN (SELECT upper(siret) FROM establishments)),
sites AS (
  SELECT siret, codePostalEtablissement AS cp, {_plain('numeroVoieEtablissement')} AS number, {_plain('libelleVoieEtablissement')} AS street
  FROM establishments),
found AS (
  SELECT n, count(*) AS n_sites, min(siret) AS siret FROM unknown JOIN sites ON sites.cp = unknown.CP AND number <> '' AND street <> ''
    AND NOT contains(number, ' ') AND regexp_extract(a, '(?:^| )([0-9][^ ]*)', 1) = number AND contains(' ' || a || ' ', ' ' || street || ' ')
  GROUP BY n)
SELECT {ROW_ID}, Code_present, Code_final, CP, Adresse, coalesce(n_sites, 0) AS n_sites, CASE WHEN n_sites = 1 THEN siret END AS siret
FROM unknown LEFT JOIN found USING (n)"""

REFERENCE_SQL = {
    "identify_codes": IDENTIFY_CODES_SQL,
    "recover_postcode_town": RECOVER_POSTCODE_TOWN_SQL,
    "siret_candidates": SIRET_CANDIDATES_SQL,
    "siren_candidates": SIREN_CANDIDATES_SQL,
    "rna_candidates": RNA_CANDIDATES_SQL,
    "numagri_candidates": NUMAGRI_CANDIDATES_SQL,
    "other_code_extract": OTHER_CODE_EXTRACT_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "column_fill_profile": COLUMN_FILL_PROFILE_SQL,
    "count_by_code_kind": COUNT_BY_CODE_KIND_SQL,
    "count_by_code_prefix": COUNT_BY_CODE_PREFIX_SQL,
    "actor_type_by_code_kind": ACTOR_TYPE_BY_CODE_KIND_SQL,
    "daily_intake_counts": DAILY_INTAKE_COUNTS_SQL,
    "list_file_summary": LIST_FILE_SUMMARY_SQL,
    "late_list_rows": LATE_LIST_ROWS_SQL,
    "repeated_actor_codes": REPEATED_ACTOR_CODES_SQL,
    "dedupe_actor_rows": DEDUPE_ACTOR_ROWS_SQL,
    "actor_list_changes": ACTOR_LIST_CHANGES_SQL,
    "dedupe_communes": DEDUPE_COMMUNES_SQL,
    "geocode_actors": GEOCODE_ACTORS_SQL,
    "geocode_by_postal_code": GEOCODE_BY_POSTAL_CODE_SQL,
    "count_by_department": COUNT_BY_DEPARTMENT_SQL,
    "top_departments": TOP_DEPARTMENTS_SQL,
    "count_departments": COUNT_DEPARTMENTS_SQL,
    "region_counts": REGION_COUNTS_SQL,
    "department_kind_counts": DEPARTMENT_KIND_COUNTS_SQL,
    "department_counts_by_list": DEPARTMENT_COUNTS_BY_LIST_SQL,
    "commune_actor_counts": COMMUNE_ACTOR_COUNTS_SQL,
    "distinct_actors_by_department": DISTINCT_ACTORS_BY_DEPARTMENT_SQL,
    "unmatched_postcodes": UNMATCHED_POSTCODES_SQL,
    "filter_numeric_code": FILTER_NUMERIC_CODE_SQL,
    "commune_code_conflicts": COMMUNE_CODE_CONFLICTS_SQL,
    "registry_check_all": REGISTRY_CHECK_ALL_SQL,
    "end_to_end_enrichment": END_TO_END_ENRICHMENT_SQL,
    "siret_address_lookup": SIRET_ADDRESS_LOOKUP_SQL,
    "siren_check": SIREN_CHECK_SQL,
    "siren_sites": SIREN_SITES_SQL,
    "join_siren_postcode": JOIN_SIREN_POSTCODE_SQL,
    "dissolution_lookup": DISSOLUTION_LOOKUP_SQL,
    "association_dissolution_lookup": ASSOCIATION_DISSOLUTION_LOOKUP_SQL,
    "filter_no_dissolution": FILTER_NO_DISSOLUTION_SQL,
    "actor_registry_names": ACTOR_REGISTRY_NAMES_SQL,
    "actor_vs_registry_postcode": ACTOR_VS_REGISTRY_POSTCODE_SQL,
    "closed_site_actors": CLOSED_SITE_ACTORS_SQL,
    "ceased_unit_actors": CEASED_UNIT_ACTORS_SQL,
    "siret_unit_check": SIRET_UNIT_CHECK_SQL,
    "sites_per_actor_siren": SITES_PER_ACTOR_SIREN_SQL,
    "registry_match_rates": REGISTRY_MATCH_RATES_SQL,
    "registry_hit_by_department": REGISTRY_HIT_BY_DEPARTMENT_SQL,
    "dissolved_actors_by_department": DISSOLVED_ACTORS_BY_DEPARTMENT_SQL,
    "registry_key_duplicates": REGISTRY_KEY_DUPLICATES_SQL,
    "join_row_audit": JOIN_ROW_AUDIT_SQL,
    "pdf_table_ingest": PDF_TABLE_INGEST_SQL,
    "quarantine_extraction_rows": QUARANTINE_EXTRACTION_ROWS_SQL,
    "clean_actor_list": CLEAN_ACTOR_LIST_SQL,
    "export_single_csv": EXPORT_SINGLE_CSV_SQL,
    "load_registry_snapshot": LOAD_REGISTRY_SNAPSHOT_SQL,
    "merge_actor_sources": MERGE_ACTOR_SOURCES_SQL,
    "incremental_clean_upsert": INCREMENTAL_CLEAN_UPSERT_SQL,
    "stream_clean_actors": CLEANED + f"SELECT {ROW_ID}, Code_present, Code_final, CP, Ville FROM cleaned",
    "stream_registry_check": REGISTRY_CHECK_ALL_SQL,
    "stream_department_counts": GEOCODED + """
SELECT nom_departement, CAST(count(Code_final) AS BIGINT) AS count_code FROM geo GROUP BY nom_departement""",
    "stream_list_day_counts": STREAM_LIST_DAY_COUNTS_SQL,
    "stream_dedupe_rows": "SELECT DISTINCT * FROM actors_raw",
    "stream_upsert_clean_actors": INCREMENTAL_CLEAN_UPSERT_SQL,
    "stream_pdf_ingest": PDF_TABLE_INGEST_SQL,
    "geocode_department_mismatch": GEOCODE_DEPARTMENT_MISMATCH_SQL,
    "registry_coverage_by_list": REGISTRY_COVERAGE_BY_LIST_SQL,
    "truncated_code_candidates": TRUNCATED_CODE_CANDIDATES_SQL,
    "actor_directory": ACTOR_DIRECTORY_SQL,
    "locate_by_town": LOCATE_BY_TOWN_SQL,
    "identify_by_address": IDENTIFY_BY_ADDRESS_SQL,
    "status_when_listed": STATUS_WHEN_LISTED_SQL,
    "nearest_pound_by_commune": NEAREST_POUND_BY_COMMUNE_SQL,
}
