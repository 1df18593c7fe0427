"""SQL statements (DuckDB dialect) of what the queries return.

Each constant is one SELECT over the raw tables (registered as views under
their own names) and is used by the tests as an independent statement of
the query, written without looking at how the Spark code goes about it.
DuckDB's decimal division returns DOUBLE, so every rounded mean and rate is
computed in integers and rounded half away from zero.
"""

from __future__ import annotations


def _rdiv(num: str, den: str) -> str:
    """Integer num/den rounded half away from zero; NULL when den is 0."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
            f"((2 * abs({num}) + ({den})) // (2 * ({den}))) END)")


def _scaled(num: str, den: str, scale: int, typ: str) -> str:
    """(num / den) already multiplied by 10^scale in ``num``, back to a decimal."""
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({_rdiv(num, den)} AS DECIMAL(38,0)) * {unit} AS {typ})"


def mean(x: str, in_scale: int, out_scale: int, typ: str, where: str | None = None) -> str:
    """Exact mean of ``x`` (a column with ``in_scale`` decimals) rounded to ``out_scale``."""
    f = f" FILTER (WHERE {where})" if where else ""
    num = f"(CAST(sum(({x}) * {10 ** in_scale}){f} AS HUGEINT) * {10 ** out_scale})"
    den = f"(count({x}){f} * {10 ** in_scale})"
    return _scaled(num, den, out_scale, typ)


def pct(hits: str, total: str, typ: str = "DECIMAL(7,2)") -> str:
    """100 * hits / total to 2 places."""
    return _scaled(f"(CAST({hits} AS HUGEINT) * 10000)", f"CAST({total} AS HUGEINT)", 2, typ)


TITLE = ("array_to_string(list_transform(regexp_extract_all({0}, '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)'), "
         "lambda r: upper(r[1]) || lower(r[2:])), '')")


def title(x: str) -> str:
    return TITLE.format(x)


STG_HOSPITALS = """
SELECT hospital_id, trim(hospital_name) AS hospital_name, upper(trim(state)) AS state, trim(city) AS city,
       bed_count, hospital_type, teaching_flag,
       CASE WHEN bed_count < 100 THEN 'Small' WHEN bed_count < 300 THEN 'Medium'
            WHEN bed_count < 600 THEN 'Large' ELSE 'Extra-Large' END AS hospital_size,
       loaded_at
FROM hospitals WHERE hospital_id IS NOT NULL
"""

STG_PATIENTS = f"""
SELECT patient_id, age, upper(gender) AS gender, {title('race')} AS race,
       {title('insurance_type')} AS insurance_type, zip_code, upper(state) AS state,
       CASE WHEN age < 18 THEN 'Pediatric' WHEN age < 45 THEN 'Adult' WHEN age < 65 THEN 'Middle-Aged'
            WHEN age < 75 THEN 'Senior' ELSE 'Elderly' END AS age_group,
       age >= 65 AS medicare_eligible, loaded_at
FROM patients WHERE patient_id IS NOT NULL AND age BETWEEN 0 AND 120
"""

STG_ADMISSIONS = f"""
SELECT admission_id, patient_id, hospital_id, admit_date, discharge_date,
       {title('admission_type')} AS admission_type,
       upper(trim(primary_diagnosis_code)) AS primary_diagnosis_code, primary_diagnosis_desc,
       los_days, readmitted_30_days, {title('discharge_disposition')} AS discharge_disposition,
       total_charges, icu_hours, icu_hours > 0 AS had_icu_stay, los_days > 7 AS long_stay_flag,
       CASE WHEN los_days <= 1 THEN '0-1 days' WHEN los_days <= 3 THEN '2-3 days'
            WHEN los_days <= 7 THEN '4-7 days' WHEN los_days <= 14 THEN '8-14 days'
            ELSE '15+ days' END AS los_bucket,
       CAST(year(admit_date) AS INTEGER) AS admit_year, CAST(month(admit_date) AS INTEGER) AS admit_month,
       CAST(quarter(admit_date) AS INTEGER) AS admit_quarter, strftime(admit_date, '%Y-%m') AS admit_month_key,
       loaded_at
FROM admissions
WHERE admission_id IS NOT NULL AND admit_date IS NOT NULL
  AND (discharge_date IS NULL OR discharge_date >= admit_date)
"""

STG_DIAGNOSES = """
SELECT diagnosis_id, admission_id, upper(trim(icd_code)) AS icd_code, icd_description, diagnosis_rank,
       diagnosis_type,
       CASE left(upper(trim(icd_code)), 1)
            WHEN 'A' THEN 'Infectious & Parasitic' WHEN 'B' THEN 'Infectious & Parasitic'
            WHEN 'C' THEN 'Neoplasms' WHEN 'D' THEN 'Blood & Immune'
            WHEN 'E' THEN 'Endocrine & Metabolic' WHEN 'F' THEN 'Mental & Behavioral'
            WHEN 'G' THEN 'Nervous System' WHEN 'H' THEN 'Eye/Ear'
            WHEN 'I' THEN 'Circulatory System' WHEN 'J' THEN 'Respiratory System'
            WHEN 'K' THEN 'Digestive System' WHEN 'L' THEN 'Skin & Subcutaneous'
            WHEN 'M' THEN 'Musculoskeletal' WHEN 'N' THEN 'Genitourinary'
            WHEN 'O' THEN 'Pregnancy & Childbirth' WHEN 'P' THEN 'Perinatal'
            WHEN 'Q' THEN 'Congenital Malformations' WHEN 'R' THEN 'Symptoms & Signs'
            WHEN 'S' THEN 'Injury & Trauma' WHEN 'T' THEN 'Injury & Trauma'
            WHEN 'Z' THEN 'Health Status Factors' ELSE 'Other' END AS icd_chapter,
       loaded_at
FROM diagnoses WHERE diagnosis_id IS NOT NULL
"""

_RATIO4 = _scaled("(CAST(avg_medicare_payments * 100 AS HUGEINT) * 10000)",
                  "CAST(avg_covered_charges * 100 AS HUGEINT)", 4, "DECIMAL(10,4)")

STG_COSTS = f"""
SELECT cost_id, hospital_id, drg_code, drg_description, total_discharges, avg_covered_charges,
       avg_total_payments, avg_medicare_payments, year,
       {_RATIO4} AS medicare_payment_ratio,
       CAST(avg_covered_charges - avg_total_payments AS DECIMAL(15,2)) AS cost_payment_gap,
       CASE WHEN total_discharges < 50 THEN 'Low Volume' WHEN total_discharges < 200 THEN 'Mid Volume'
            ELSE 'High Volume' END AS volume_tier,
       loaded_at
FROM medicare_costs WHERE cost_id IS NOT NULL AND avg_covered_charges > 0
"""

PATIENT_ADMISSIONS = f"""
WITH a AS ({STG_ADMISSIONS}), p AS ({STG_PATIENTS}), h AS ({STG_HOSPITALS})
SELECT a.admission_id, a.admit_date, a.discharge_date, a.admit_year, a.admit_month, a.admit_quarter,
       a.admit_month_key, a.admission_type, a.primary_diagnosis_code, a.primary_diagnosis_desc, a.los_days,
       a.los_bucket, a.readmitted_30_days, a.discharge_disposition, a.total_charges, a.icu_hours,
       a.had_icu_stay, a.long_stay_flag,
       p.patient_id, p.age, p.age_group, p.gender, p.race, p.insurance_type, p.medicare_eligible,
       p.state AS patient_state,
       h.hospital_id, h.hospital_name, h.state AS hospital_state, h.hospital_type, h.hospital_size,
       h.teaching_flag, h.bed_count
FROM a LEFT JOIN p ON a.patient_id = p.patient_id LEFT JOIN h ON a.hospital_id = h.hospital_id
"""

COMORBIDITY_COUNTS = f"""
SELECT admission_id, count(*) AS comorbidity_count FROM ({STG_DIAGNOSES}) GROUP BY admission_id
"""

_SCORE_SELECT = """
SELECT e.* EXCLUDE (core, total),
       CAST(round(CASE WHEN total IS NULL THEN 100 ELSE least(100, total) END, 1) AS DECIMAL(5,1))
           AS readmission_risk_score,
       CASE WHEN core < 20 THEN 'Low' WHEN core < 50 THEN 'Medium' ELSE 'High' END AS risk_tier
FROM (
  SELECT s.*, core + CASE WHEN long_stay_flag THEN 5 ELSE 0 END
              + CASE WHEN complex_discharge THEN 6 ELSE 0 END AS total
  FROM (
    SELECT b.*, comorbidity_count * 4.0 + prior_admission_count * 3.0 + los_days * 1.5
                + CASE WHEN had_icu_stay THEN 10 ELSE 0 END
                + CASE WHEN medicare_eligible THEN 8 ELSE 0 END AS core
    FROM with_counts b
  ) s
) e
"""

# A patient's k admissions on one day, p after earlier days, each appear k
# times, with the prior counts p to p + k - 1.
READMISSION_FEATURES = f"""
WITH stays AS ({PATIENT_ADMISSIONS}),
patient_days AS (
  SELECT patient_id, admit_date, count(*) AS k FROM stays WHERE patient_id IS NOT NULL GROUP BY ALL
),
prior_counts AS (
  SELECT today.patient_id, today.admit_date,
         unnest(range(CAST(coalesce(sum(past.k), 0) AS BIGINT),
                      CAST(coalesce(sum(past.k), 0) + today.k AS BIGINT))) AS n
  FROM patient_days today LEFT JOIN patient_days past
    ON past.patient_id = today.patient_id AND past.admit_date < today.admit_date
  GROUP BY today.patient_id, today.admit_date, today.k
),
with_counts AS (
  SELECT stays.*,
         (SELECT count(*) FROM diagnoses d
          WHERE d.diagnosis_id IS NOT NULL AND d.admission_id = stays.admission_id) AS comorbidity_count,
         coalesce(prior_counts.n, 0) AS prior_admission_count,
         coalesce(discharge_disposition IN ('Snf', 'Rehab', 'Home Health'), false) AS complex_discharge
  FROM stays LEFT JOIN prior_counts USING (patient_id, admit_date)
)
{_SCORE_SELECT}
"""

READMISSION_FEATURES_ONE_ROW = f"""
WITH base AS ({PATIENT_ADMISSIONS}),
cc AS ({COMORBIDITY_COUNTS}),
with_counts AS (
  SELECT base.*, CAST(coalesce(cc.comorbidity_count, 0) AS BIGINT) AS comorbidity_count,
         CAST(CASE WHEN base.patient_id IS NULL THEN 0 ELSE
              row_number() OVER (PARTITION BY base.patient_id ORDER BY base.admit_date, base.admission_id) - 1
              END AS BIGINT) AS prior_admission_count,
         coalesce(base.discharge_disposition IN ('Snf', 'Rehab', 'Home Health'), false) AS complex_discharge
  FROM base LEFT JOIN cc ON base.admission_id = cc.admission_id
)
{_SCORE_SELECT}
"""

PRIOR_ADMISSION_COUNT = f"""
SELECT admission_id, patient_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY admit_date, admission_id) - 1 AS BIGINT)
           AS prior_admission_count
FROM ({STG_ADMISSIONS}) WHERE patient_id IS NOT NULL
"""

_RATE = pct("sum(CAST(readmitted_30_days AS INTEGER))", "count(readmitted_30_days)")



def _readmission_mart(baseline: str) -> str:
    """Hospital quarters next to the national rate of the year's admissions that meet ``baseline``."""
    return f"""
SELECT hospital_id, hospital_name, hospital_state, hospital_type, hospital_size, teaching_flag,
       admit_year, admit_quarter,
       count(*) AS total_admissions,
       CAST(sum(CAST(readmitted_30_days AS INTEGER)) AS BIGINT) AS readmissions,
       {_RATE} AS readmission_rate_pct,
       {mean('los_days', 0, 2, 'DECIMAL(10,2)')} AS avg_los_days,
       {mean('total_charges', 2, 2, 'DECIMAL(14,2)')} AS avg_charges,
       {mean('readmission_risk_score', 1, 2, 'DECIMAL(6,2)')} AS avg_risk_score,
       CAST(count_if(risk_tier = 'High') AS BIGINT) AS high_risk_patients,
       CAST(count_if(risk_tier = 'Medium') AS BIGINT) AS medium_risk_patients,
       CAST(count_if(risk_tier = 'Low') AS BIGINT) AS low_risk_patients,
       {mean('comorbidity_count', 0, 2, 'DECIMAL(8,2)')} AS avg_comorbidities,
       CAST(sum(CAST(had_icu_stay AS INTEGER)) AS BIGINT) AS icu_admissions,
       {mean('icu_hours', 0, 1, 'DECIMAL(8,1)', where='had_icu_stay')} AS avg_icu_hours,
       any_value(national) AS national_avg_readmission_rate,
       CAST({_RATE} - any_value(national) AS DECIMAL(8,2)) AS vs_national_avg
FROM ({READMISSION_FEATURES}) LEFT JOIN (
  SELECT admit_year, {_RATE} AS national FROM ({READMISSION_FEATURES}) WHERE {baseline} GROUP BY admit_year
) USING (admit_year)
GROUP BY hospital_id, hospital_name, hospital_state, hospital_type, hospital_size, teaching_flag,
         admit_year, admit_quarter
"""


MART_READMISSION_ANALYSIS = _readmission_mart("admit_month = 6")

DRG_BENCHMARKS = f"""
SELECT drg_code, drg_description, year,
       {mean('avg_covered_charges', 2, 2, 'DECIMAL(14,2)')} AS national_avg_charges,
       {mean('avg_total_payments', 2, 2, 'DECIMAL(14,2)')} AS national_avg_payments,
       {mean('avg_medicare_payments', 2, 2, 'DECIMAL(14,2)')} AS national_avg_medicare,
       CAST(sum(total_discharges) AS BIGINT) AS national_total_discharges
FROM ({STG_COSTS}) GROUP BY ALL
"""

_PCT_VS = _scaled("(CAST((c.avg_covered_charges - b.national_avg_charges) * 100 AS HUGEINT) * 10000)",
                  "CAST(b.national_avg_charges * 100 AS HUGEINT)", 2, "DECIMAL(20,2)")

MART_COST_ANALYSIS = f"""
WITH c AS ({STG_COSTS}), h AS ({STG_HOSPITALS}), b AS ({DRG_BENCHMARKS})
SELECT c.hospital_id, h.hospital_name, h.state, h.hospital_type, h.hospital_size, h.teaching_flag,
       c.drg_code, c.drg_description, c.year, c.total_discharges, c.avg_covered_charges,
       c.avg_total_payments, c.avg_medicare_payments, c.medicare_payment_ratio, c.cost_payment_gap,
       c.volume_tier, b.national_avg_charges, b.national_avg_payments, b.national_avg_medicare,
       CAST(c.avg_covered_charges - b.national_avg_charges AS DECIMAL(15,2)) AS charge_vs_national,
       {_PCT_VS} AS charge_pct_vs_national,
       CASE WHEN c.avg_covered_charges > b.national_avg_charges * 1.25 THEN 'High Cost Outlier'
            WHEN c.avg_covered_charges < b.national_avg_charges * 0.75 THEN 'Low Cost Outlier'
            ELSE 'Within Benchmark' END AS cost_efficiency_flag,
       CAST(c.avg_covered_charges - c.avg_total_payments AS DECIMAL(15,2)) AS write_off_per_discharge,
       CAST((c.avg_covered_charges - c.avg_total_payments) * c.total_discharges AS DECIMAL(25,2))
           AS total_write_off_estimate
FROM c LEFT JOIN h ON c.hospital_id = h.hospital_id
LEFT JOIN b ON c.drg_code = b.drg_code AND c.year = b.year
"""

MART_PATIENT_SUMMARY = f"""
WITH f AS ({READMISSION_FEATURES}),
modes AS (
  SELECT patient_id, age, age_group, gender, race, insurance_type, medicare_eligible, patient_state,
         first(primary_diagnosis_code ORDER BY n DESC, primary_diagnosis_code ASC) AS most_common_diagnosis
  FROM (SELECT patient_id, age, age_group, gender, race, insurance_type, medicare_eligible, patient_state,
               primary_diagnosis_code, count(*) AS n
        FROM f WHERE primary_diagnosis_code IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
agg AS (
  SELECT patient_id, age, age_group, gender, race, insurance_type, medicare_eligible, patient_state,
         count(*) AS total_admissions, min(admit_date) AS first_admission_date,
         max(admit_date) AS last_admission_date,
         CAST(datediff('day', min(admit_date), max(admit_date)) AS INTEGER) AS days_in_system,
         CAST(sum(CAST(readmitted_30_days AS INTEGER)) AS BIGINT) AS total_readmissions,
         {_RATE} AS personal_readmission_rate_pct,
         {mean('los_days', 0, 2, 'DECIMAL(10,2)')} AS avg_los,
         CAST(sum(los_days) AS BIGINT) AS total_inpatient_days,
         {mean('total_charges', 2, 2, 'DECIMAL(14,2)')} AS avg_charge_per_visit,
         CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_lifetime_charges,
         CAST(sum(CAST(had_icu_stay AS INTEGER)) AS BIGINT) AS icu_visits,
         CAST(sum(icu_hours) AS BIGINT) AS total_icu_hours,
         {mean('comorbidity_count', 0, 2, 'DECIMAL(8,2)')} AS avg_comorbidity_count,
         CAST(max(comorbidity_count) AS BIGINT) AS max_comorbidity_count,
         {mean('readmission_risk_score', 1, 2, 'DECIMAL(6,2)')} AS avg_risk_score,
         max(readmission_risk_score) AS peak_risk_score
  FROM f GROUP BY ALL
)
SELECT agg.*, modes.most_common_diagnosis,
       (agg.total_admissions >= 5 OR agg.total_lifetime_charges >= 100000) AS high_utiliser
FROM agg LEFT JOIN modes
  ON agg.patient_id IS NOT DISTINCT FROM modes.patient_id AND agg.age IS NOT DISTINCT FROM modes.age
 AND agg.age_group IS NOT DISTINCT FROM modes.age_group AND agg.gender IS NOT DISTINCT FROM modes.gender
 AND agg.race IS NOT DISTINCT FROM modes.race AND agg.insurance_type IS NOT DISTINCT FROM modes.insurance_type
 AND agg.medicare_eligible IS NOT DISTINCT FROM modes.medicare_eligible
 AND agg.patient_state IS NOT DISTINCT FROM modes.patient_state
"""

MONTHLY_READMISSIONS = f"""
SELECT admit_year, admit_month_key, count(*) AS total_admissions,
       CAST(sum(CAST(readmitted_30_days AS INTEGER)) AS BIGINT) AS readmissions,
       {_RATE} AS readmission_rate_pct,
       {mean('total_charges', 2, 2, 'DECIMAL(14,2)')} AS avg_charges
FROM ({READMISSION_FEATURES}) GROUP BY ALL
"""

HOSPITAL_QUARTER_TIERS = f"""
SELECT hospital_id, admit_year, admit_quarter, count(*) AS total_admissions,
       count(*) FILTER (WHERE risk_tier = 'Low') AS low, count(*) FILTER (WHERE risk_tier = 'Medium') AS medium,
       count(*) FILTER (WHERE risk_tier = 'High') AS high
FROM ({READMISSION_FEATURES}) GROUP BY ALL
"""

STAY_LENGTH_MISMATCHES = """
SELECT admission_id, los_days, CAST(datediff('day', admit_date, discharge_date) AS INTEGER) AS date_days,
       CAST(datediff('day', admit_date, discharge_date) - los_days AS INTEGER) AS difference
FROM admissions
WHERE los_days IS NOT NULL AND discharge_date IS NOT NULL
  AND datediff('day', admit_date, discharge_date) <> los_days
"""

READMISSION_GAP_DAYS = f"""
SELECT admission_id, patient_id, next_admission_id,
       CAST(datediff('day', discharge_date, next_admit) AS INTEGER) AS gap_days,
       datediff('day', discharge_date, next_admit) BETWEEN 0 AND 30 AS within_30
FROM (
  SELECT admission_id, patient_id, discharge_date,
         lead(admission_id) OVER w AS next_admission_id, lead(admit_date) OVER w AS next_admit
  FROM ({STG_ADMISSIONS}) WHERE patient_id IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)
)
"""

READMISSION_EPISODES = f"""
WITH s AS (
  SELECT admission_id, patient_id, admit_date, discharge_date,
         lag(discharge_date) OVER w AS prev_dis, row_number() OVER w AS rn
  FROM ({STG_ADMISSIONS}) WHERE patient_id IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)
), e AS (
  SELECT *, sum(CASE WHEN rn = 1 OR prev_dis IS NULL OR datediff('day', prev_dis, admit_date) > 30
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY admit_date, admission_id) AS episode_no
  FROM s
)
SELECT patient_id, CAST(episode_no AS INTEGER) AS episode_no,
       first(admission_id ORDER BY admit_date, admission_id) AS first_admission_id,
       min(admit_date) AS start_date, max(discharge_date) AS end_date, count(*) AS admissions
FROM e GROUP BY patient_id, episode_no
"""

NULL_KEY_CHECK = """
SELECT 'hospitals' AS table_name, 'hospital_id' AS column_name, count(*) FILTER (WHERE hospital_id IS NULL) AS nulls FROM hospitals
UNION ALL SELECT 'hospitals', 'hospital_name', count(*) FILTER (WHERE hospital_name IS NULL) FROM hospitals
UNION ALL SELECT 'hospitals', 'state', count(*) FILTER (WHERE state IS NULL) FROM hospitals
UNION ALL SELECT 'patients', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM patients
UNION ALL SELECT 'admissions', 'admission_id', count(*) FILTER (WHERE admission_id IS NULL) FROM admissions
UNION ALL SELECT 'admissions', 'admit_date', count(*) FILTER (WHERE admit_date IS NULL) FROM admissions
UNION ALL SELECT 'diagnoses', 'diagnosis_id', count(*) FILTER (WHERE diagnosis_id IS NULL) FROM diagnoses
UNION ALL SELECT 'diagnoses', 'admission_id', count(*) FILTER (WHERE admission_id IS NULL) FROM diagnoses
UNION ALL SELECT 'diagnoses', 'icd_code', count(*) FILTER (WHERE icd_code IS NULL) FROM diagnoses
UNION ALL SELECT 'medicare_costs', 'cost_id', count(*) FILTER (WHERE cost_id IS NULL) FROM medicare_costs
"""

ORPHAN_REFERENCE_CHECK = """
SELECT 'admissions' AS child_table, 'patient_id' AS child_column, count(*) AS orphans,
       count(DISTINCT patient_id) AS distinct_missing
FROM admissions WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'admissions', 'hospital_id', count(*), count(DISTINCT hospital_id)
FROM admissions WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL)
UNION ALL
SELECT 'diagnoses', 'admission_id', count(*), count(DISTINCT admission_id)
FROM diagnoses WHERE admission_id IS NOT NULL AND admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)
UNION ALL
SELECT 'medicare_costs', 'hospital_id', count(*), count(DISTINCT hospital_id)
FROM medicare_costs WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL)
"""

DISPOSITION_OUTCOMES = f"""
SELECT discharge_disposition,
       coalesce(discharge_disposition IN ('Snf', 'Rehab', 'Home Health'), false) AS complex_discharge,
       count(*) AS admissions, count(*) FILTER (WHERE readmitted_30_days) AS readmissions,
       {pct('count(*) FILTER (WHERE readmitted_30_days)', 'count(readmitted_30_days)')} AS readmission_rate_pct,
       {mean('los_days', 0, 2, 'DECIMAL(10,2)')} AS avg_los_days
FROM ({STG_ADMISSIONS}) GROUP BY discharge_disposition
"""

ROLLING_90_DAY_READMISSIONS = f"""
WITH a AS ({STG_ADMISSIONS})
SELECT d.hospital_id, d.admit_date, count(*) AS admissions_90d,
       count(*) FILTER (WHERE a.readmitted_30_days) AS readmissions_90d,
       {pct('count(*) FILTER (WHERE a.readmitted_30_days)', 'count(a.readmitted_30_days)')} AS rate_90d
FROM (SELECT DISTINCT hospital_id, admit_date FROM a WHERE hospital_id IS NOT NULL) d
JOIN a ON a.hospital_id = d.hospital_id AND a.admit_date BETWEEN d.admit_date - INTERVAL 89 DAY AND d.admit_date
GROUP BY d.hospital_id, d.admit_date
"""

FEED_TYPED_LINES = """
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, arrived_at, admission_id, patient_id, hospital_id,
       CAST(nullif(trim(admit_date), '') AS DATE) AS admit_date,
       CAST(nullif(trim(discharge_date), '') AS DATE) AS discharge_date,
       admission_type, primary_diagnosis_code, primary_diagnosis_desc,
       CAST(nullif(trim(los_days), '') AS INTEGER) AS los_days,
       coalesce(lower(trim(readmitted_30_days)) IN ('true', '1', 'yes'), false) AS readmitted_30_days,
       discharge_disposition,
       CAST(nullif(trim(total_charges), '') AS DECIMAL(12,2)) AS total_charges,
       CAST(nullif(trim(icu_hours), '') AS INTEGER) AS icu_hours
FROM admission_feed
"""

LATE_FEED_LINES = f"""
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE datediff('day', coalesce(discharge_date, admit_date), CAST(arrived_at AS DATE)) > 30) AS late_lines,
       min(admit_date) AS oldest_admit_date
FROM ({FEED_TYPED_LINES}) GROUP BY file_name
"""

_FEED_VALUES = ("patient_id, hospital_id, admit_date, discharge_date, admission_type, primary_diagnosis_code, "
                "primary_diagnosis_desc, los_days, readmitted_30_days, discharge_disposition, total_charges, icu_hours")

INGEST_ADMISSION_FEED = f"""
WITH w AS (
  SELECT * FROM ({FEED_TYPED_LINES}) WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT coalesce(w.admission_id, s.admission_id) AS admission_id,
       {", ".join(f"CASE WHEN w.admission_id IS NOT NULL THEN w.{c} ELSE s.{c} END AS {c}" for c in _FEED_VALUES.split(", "))},
       s.loaded_at
FROM w FULL OUTER JOIN admissions s ON w.admission_id = s.admission_id
"""

INGEST_CHANGE_SUMMARY = f"""
WITH w AS (
  SELECT * FROM ({FEED_TYPED_LINES}) WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
), j AS (
  SELECT CASE WHEN w.admission_id IS NULL THEN 'untouched' WHEN s.admission_id IS NULL THEN 'inserted'
              WHEN {" AND ".join(f"w.{c} IS NOT DISTINCT FROM s.{c}" for c in _FEED_VALUES.split(", "))}
              THEN 'unchanged' ELSE 'updated' END AS outcome
  FROM w FULL OUTER JOIN admissions s ON w.admission_id = s.admission_id
)
SELECT o.outcome, count(j.outcome) AS admissions
FROM (VALUES ('inserted'), ('updated'), ('unchanged'), ('untouched')) o(outcome)
LEFT JOIN j ON j.outcome = o.outcome GROUP BY o.outcome
"""

RECENT_LOAD_RUNS = """
SELECT run_id, dag_id, status, rows_loaded, CAST(start_time AS VARCHAR) AS start_time,
       CAST(end_time AS VARCHAR) AS end_time
FROM load_runs ORDER BY run_id DESC LIMIT 20
"""

READMISSION_BY_INSURANCE = f"""
SELECT insurance_type, admit_year, count(*) AS admissions, count(*) FILTER (WHERE readmitted_30_days) AS readmissions,
       {pct('count(*) FILTER (WHERE readmitted_30_days)', 'count(readmitted_30_days)')} AS readmission_rate_pct,
       {mean('readmission_risk_score', 1, 2, 'DECIMAL(6,2)')} AS avg_risk_score
FROM ({READMISSION_FEATURES_ONE_ROW}) GROUP BY insurance_type, admit_year
"""


MART_READMISSION_YEAR_BASELINE = _readmission_mart("true")

MART_COST_MATCHED_DESCRIPTION = ("SELECT c.cost_id, c.hospital_id, " + MART_COST_ANALYSIS.split("SELECT c.hospital_id, ", 1)[1]
                                 .replace("c.year = b.year", "c.year = b.year AND c.drg_description IS NOT DISTINCT FROM b.drg_description"))
MART_COST_MATCHED_DESCRIPTION = MART_COST_ANALYSIS.split("SELECT c.hospital_id, ", 1)[0] + MART_COST_MATCHED_DESCRIPTION

DIAGNOSIS_SUMMARY = f"""
SELECT primary_diagnosis_code, primary_diagnosis_desc, admit_year, count(*) AS total_admissions,
       CAST(sum(CAST(readmitted_30_days AS INTEGER)) AS BIGINT) AS readmissions,
       {_RATE} AS readmission_rate_pct,
       {mean('los_days', 0, 2, 'DECIMAL(10,2)')} AS avg_los_days,
       {mean('total_charges', 2, 2, 'DECIMAL(14,2)')} AS avg_charges
FROM ({READMISSION_FEATURES}) GROUP BY ALL
"""

MONTHLY_TREND = f"SELECT * FROM ({MONTHLY_READMISSIONS}) WHERE admit_year = 2022"

_GRAIN = ["hospital_id", "hospital_name", "hospital_state", "hospital_type", "hospital_size", "teaching_flag",
          "admit_year", "admit_quarter"]

READMISSION_RATES = f"""
SELECT hospital_id, hospital_name, hospital_state, hospital_type, admit_year, total_admissions, readmissions,
       readmission_rate_pct, avg_los_days, avg_charges, avg_risk_score, high_risk_patients, icu_admissions,
       vs_national_avg
FROM ({MART_READMISSION_ANALYSIS}) WHERE readmission_rate_pct >= 0
ORDER BY readmission_rate_pct DESC NULLS FIRST, {", ".join(k + " ASC NULLS FIRST" for k in _GRAIN)}
LIMIT 100
"""

READMISSION_SUMMARY = f"""
SELECT admit_year, count(DISTINCT hospital_id) AS hospitals, CAST(sum(total_admissions) AS BIGINT) AS total_admissions,
       CAST(sum(readmissions) AS BIGINT) AS total_readmissions,
       {mean('readmission_rate_pct', 2, 2, 'DECIMAL(7,2)')} AS avg_readmission_rate,
       min(readmission_rate_pct) AS min_rate, max(readmission_rate_pct) AS max_rate,
       {mean('avg_charges', 2, 2, 'DECIMAL(14,2)')} AS avg_charges_per_admission
FROM ({MART_READMISSION_ANALYSIS}) GROUP BY admit_year
"""

COST_RECORDS = f"""
SELECT hospital_id, hospital_name, state, drg_code, drg_description, year, total_discharges, avg_covered_charges,
       avg_medicare_payments, medicare_payment_ratio, cost_payment_gap, charge_vs_national, cost_efficiency_flag,
       total_write_off_estimate
FROM ({MART_COST_ANALYSIS})
ORDER BY total_write_off_estimate DESC NULLS LAST, hospital_id ASC NULLS FIRST, drg_code ASC NULLS FIRST,
         drg_description ASC NULLS FIRST, year ASC NULLS FIRST
LIMIT 100
"""

DRG_BENCHMARK_SUMMARY = f"""
SELECT drg_code, drg_description, year, count(DISTINCT hospital_id) AS hospitals_reporting,
       {mean('avg_covered_charges', 2, 2, 'DECIMAL(14,2)')} AS national_avg_charges,
       {mean('avg_medicare_payments', 2, 2, 'DECIMAL(14,2)')} AS national_avg_medicare,
       {mean('medicare_payment_ratio', 4, 4, 'DECIMAL(10,4)')} AS avg_payment_ratio,
       CAST(sum(total_discharges) AS BIGINT) AS total_discharges
FROM ({MART_COST_ANALYSIS}) GROUP BY ALL
"""

PATIENT_RISK_LIST = f"""
SELECT patient_id, age, age_group, gender, race, insurance_type, total_admissions, total_readmissions,
       personal_readmission_rate_pct, avg_los, total_lifetime_charges, avg_risk_score, high_utiliser
FROM ({MART_PATIENT_SUMMARY}) WHERE total_admissions >= 1
ORDER BY avg_risk_score DESC NULLS FIRST, patient_id ASC NULLS FIRST LIMIT 100
"""

DEMOGRAPHICS = f"""
SELECT age_group, gender, race, insurance_type, count(*) AS patients,
       {mean('total_admissions', 0, 2, 'DECIMAL(10,2)')} AS avg_admissions,
       {mean('personal_readmission_rate_pct', 2, 2, 'DECIMAL(7,2)')} AS avg_readmission_rate,
       {mean('avg_risk_score', 2, 2, 'DECIMAL(6,2)')} AS avg_risk_score,
       count(*) FILTER (WHERE high_utiliser) AS high_utilisers
FROM ({MART_PATIENT_SUMMARY}) GROUP BY ALL
"""

_POOLED = f"""CAST(sum(total_admissions) AS BIGINT) AS admissions, CAST(sum(readmissions) AS BIGINT) AS readmissions,
       {pct('sum(readmissions)', 'sum(total_admissions)')} AS pooled_rate_pct"""

HOSPITALS_ABOVE_RATE = f"""
SELECT * FROM (
  SELECT hospital_id, hospital_name, {_POOLED}
  FROM ({MART_READMISSION_ANALYSIS}) WHERE hospital_state = 'MA' AND admit_year = 2022
  GROUP BY hospital_id, hospital_name
) WHERE pooled_rate_pct > 20
"""

TEACHING_COMPARISON = f"""
SELECT teaching_flag, {_POOLED} FROM ({MART_READMISSION_ANALYSIS}) GROUP BY teaching_flag
"""

TOP_DRG_WRITE_OFFS = f"""
SELECT drg_code, sum(total_write_off_estimate) AS total_write_off FROM ({MART_COST_ANALYSIS})
GROUP BY drg_code ORDER BY total_write_off DESC NULLS LAST, drg_code ASC NULLS FIRST LIMIT 5
"""

DRG_COST_OUTLIERS = f"""
SELECT * FROM ({MART_COST_ANALYSIS}) WHERE drg_code = '470' AND cost_efficiency_flag = 'High Cost Outlier'
"""

HEART_FAILURE_CHARGES_BY_SIZE = f"""
SELECT hospital_size, count(*) AS admissions, {mean('total_charges', 2, 2, 'DECIMAL(14,2)')} AS avg_charges
FROM ({READMISSION_FEATURES}) WHERE starts_with(primary_diagnosis_code, 'I50') GROUP BY hospital_size
"""

HIGH_RISK_BY_DISPOSITION = f"""
SELECT d.discharge_disposition, count(DISTINCT f.patient_id) AS patients
FROM (VALUES ('Snf'), ('Home')) d(discharge_disposition)
LEFT JOIN (SELECT * FROM ({READMISSION_FEATURES}) WHERE risk_tier = 'High') f
  ON f.discharge_disposition = d.discharge_disposition
GROUP BY d.discharge_disposition
"""

MEDICARE_ICU_SHARE = f"""
SELECT count(*) AS eligible_patients, count(*) FILTER (WHERE icu_visits > 0) AS with_icu,
       {pct('count(*) FILTER (WHERE icu_visits > 0)', 'count(*)')} AS icu_share_pct
FROM ({MART_PATIENT_SUMMARY}) WHERE medicare_eligible
"""

ROW_COUNT_GATE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({m} AS BIGINT) AS minimum, count(*) >= {m} AS passed FROM {t}"
    for t, m in (("hospitals", 10), ("patients", 100), ("admissions", 500), ("diagnoses", 500), ("medicare_costs", 10)))

_KEYS = (("hospitals", "hospital_id"), ("patients", "patient_id"), ("admissions", "admission_id"),
         ("diagnoses", "diagnosis_id"), ("medicare_costs", "cost_id"))

DUPLICATE_KEY_CHECK = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1" for t, k in _KEYS)

VALUE_RANGE_CHECK = f"""
SELECT 'patients' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age < 0 OR age > 120) AS violations FROM patients
UNION ALL SELECT 'mart_readmission_analysis', 'readmission_rate_pct',
       count(*) FILTER (WHERE readmission_rate_pct < 0 OR readmission_rate_pct > 100) FROM ({MART_READMISSION_ANALYSIS})
UNION ALL SELECT 'mart_patient_summary', 'total_admissions', count(*) FILTER (WHERE total_admissions < 1)
FROM ({MART_PATIENT_SUMMARY})
"""

_LENGTHS = {
    "hospitals": [("hospital_id", 10), ("hospital_name", 200), ("state", 2), ("city", 100), ("hospital_type", 50)],
    "patients": [("patient_id", 20), ("gender", 1), ("race", 50), ("insurance_type", 50), ("zip_code", 10),
                 ("state", 2)],
    "admissions": [("admission_id", 20), ("patient_id", 20), ("hospital_id", 10), ("admission_type", 30),
                   ("primary_diagnosis_code", 10), ("primary_diagnosis_desc", 200), ("discharge_disposition", 50)],
    "diagnoses": [("diagnosis_id", 20), ("admission_id", 20), ("icd_code", 10), ("icd_description", 200),
                  ("diagnosis_type", 30)],
    "medicare_costs": [("cost_id", 20), ("hospital_id", 10), ("drg_code", 10), ("drg_description", 200)],
}

DOMAIN_LENGTH_CHECK = " UNION ALL ".join(
    ["SELECT 'patients' AS table_name, 'gender' AS column_name, 'domain' AS rule, "
     "count(*) FILTER (WHERE gender NOT IN ('M', 'F', 'U')) AS violations FROM patients"]
    + [f"SELECT '{t}', '{c}', 'length', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}"
       for t, cols in _LENGTHS.items() for c, n in cols])


def _assert_row(table, col, test, failing, source):
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{test}' AS test, count(*) FILTER (WHERE {failing}) AS failures, "
            f"count(*) FILTER (WHERE {failing}) = 0 AS passed FROM {source}")


def _unique_row(table, col, source):
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'unique' AS test, "
            f"CAST(coalesce(sum(n), 0) AS BIGINT) AS failures, coalesce(sum(n), 0) = 0 AS passed FROM "
            f"(SELECT count(*) AS n FROM {source} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)")


QUALITY_REPORT = " UNION ALL ".join(
    [x for t, k in _KEYS for x in (_unique_row(t, k, t), _assert_row(t, k, "not_null", f"{k} IS NULL", t))]
    + [_assert_row("hospitals", "state", "not_null", "state IS NULL", "hospitals"),
       _assert_row("admissions", "patient_id", "not_null", "patient_id IS NULL", "admissions"),
       _assert_row("admissions", "admit_date", "not_null", "admit_date IS NULL", "admissions"),
       _assert_row("mart_readmission_analysis", "hospital_id", "not_null", "hospital_id IS NULL",
                   f"({MART_READMISSION_ANALYSIS})"),
       _assert_row("mart_readmission_analysis", "readmission_rate_pct", "not_null", "readmission_rate_pct IS NULL",
                   f"({MART_READMISSION_ANALYSIS})"),
       _assert_row("mart_readmission_analysis", "readmission_rate_pct", "accepted_range",
                   "readmission_rate_pct < 0 OR readmission_rate_pct > 100", f"({MART_READMISSION_ANALYSIS})"),
       _assert_row("mart_cost_analysis", "hospital_id", "not_null", "hospital_id IS NULL", f"({MART_COST_ANALYSIS})"),
       _assert_row("mart_cost_analysis", "drg_code", "not_null", "drg_code IS NULL", f"({MART_COST_ANALYSIS})"),
       _unique_row("mart_patient_summary", "patient_id", f"({MART_PATIENT_SUMMARY})"),
       _assert_row("mart_patient_summary", "patient_id", "not_null", "patient_id IS NULL", f"({MART_PATIENT_SUMMARY})"),
       _assert_row("mart_patient_summary", "total_admissions", "accepted_range", "total_admissions < 1",
                   f"({MART_PATIENT_SUMMARY})")])

_OUTCOME = f"""count(*) AS admissions, count(*) FILTER (WHERE readmitted_30_days) AS readmissions,
       {pct('count(*) FILTER (WHERE readmitted_30_days)', 'count(readmitted_30_days)')} AS readmission_rate_pct"""

RISK_TIER_OUTCOMES = f"""
SELECT risk_tier, admit_year, {_OUTCOME}, {mean('readmission_risk_score', 1, 2, 'DECIMAL(6,2)')} AS avg_risk_score
FROM ({READMISSION_FEATURES_ONE_ROW}) GROUP BY risk_tier, admit_year
"""

LATE_LOADED_ADMISSIONS = f"""
SELECT strftime(admit_date, '%Y-%m') AS admit_month_key, count(*) AS admissions,
       count(*) FILTER (WHERE lag_days > 90) AS late, {pct('count(*) FILTER (WHERE lag_days > 90)', 'count(*)')} AS late_pct,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT admit_date, datediff('day', coalesce(discharge_date, admit_date), CAST(loaded_at AS DATE)) AS lag_days
      FROM admissions WHERE loaded_at IS NOT NULL)
GROUP BY 1
"""

_DX_ADM = f"""(SELECT DISTINCT admission_id, KEY_COLUMN FROM ({STG_DIAGNOSES}) WHERE admission_id IS NOT NULL) d
JOIN ({STG_ADMISSIONS}) a USING (admission_id)"""

DIAGNOSIS_CODE_OUTCOMES = f"""
SELECT icd_code, {_OUTCOME}, {mean('total_charges', 2, 2, 'DECIMAL(14,2)')} AS avg_charges
FROM {_DX_ADM.replace('KEY_COLUMN', 'icd_code')} GROUP BY icd_code
"""

READMISSION_BY_CHAPTER = f"""
SELECT icd_chapter, {_OUTCOME} FROM {_DX_ADM.replace('KEY_COLUMN', 'icd_chapter')} GROUP BY icd_chapter
"""

READMISSION_BY_STAY_BUCKET = f"""
SELECT los_bucket, admission_type, {_OUTCOME}, {mean('total_charges', 2, 2, 'DECIMAL(14,2)')} AS avg_charges
FROM ({STG_ADMISSIONS}) GROUP BY los_bucket, admission_type
"""

READMISSION_FLAG_AGREEMENT = f"""
SELECT a.admit_year, a.readmitted_30_days AS reported, g.within_30 AS observed, count(*) AS admissions
FROM ({READMISSION_GAP_DAYS}) g JOIN ({STG_ADMISSIONS}) a USING (admission_id)
GROUP BY 1, 2, 3
"""

_HOSPITAL_YEAR_RATES = f"""count(*) AS admissions,
       {pct('count(*) FILTER (WHERE readmitted_30_days)', 'count(readmitted_30_days)')} AS readmission_rate_pct"""

HOSPITAL_RANK_IN_STATE = f"""
SELECT * FROM (
  SELECT hospital_state, admit_year, hospital_id, admissions, readmission_rate_pct,
         CAST(dense_rank() OVER (PARTITION BY hospital_state, admit_year
                                 ORDER BY readmission_rate_pct DESC NULLS LAST) AS INTEGER) AS rank_in_state
  FROM (SELECT hospital_state, admit_year, hospital_id, {_HOSPITAL_YEAR_RATES}
        FROM ({READMISSION_FEATURES_ONE_ROW}) WHERE hospital_id IS NOT NULL AND hospital_state IS NOT NULL
        GROUP BY 1, 2, 3 HAVING count(*) >= 30)
) WHERE rank_in_state <= 3
"""

HOSPITAL_YOY_READMISSION_CHANGE = f"""
SELECT hospital_id, admit_year, readmission_rate_pct,
       lag(readmission_rate_pct) OVER (PARTITION BY hospital_id ORDER BY admit_year) AS prior_rate,
       CAST(readmission_rate_pct - lag(readmission_rate_pct) OVER (PARTITION BY hospital_id ORDER BY admit_year)
            AS DECIMAL(8,2)) AS change_pct_points
FROM (SELECT hospital_id, admit_year, {pct('count(*) FILTER (WHERE readmitted_30_days)', 'count(readmitted_30_days)')} AS readmission_rate_pct
      FROM ({READMISSION_FEATURES_ONE_ROW}) WHERE hospital_id IS NOT NULL GROUP BY 1, 2)
"""

ADMISSIONS_CUBE = f"""
SELECT hospital_state, hospital_type, admit_year,
       grouping(hospital_state) = 1 AS state_all, grouping(hospital_type) = 1 AS type_all,
       grouping(admit_year) = 1 AS year_all,
       count(*) AS admissions, count(*) FILTER (WHERE readmitted_30_days) AS readmissions
FROM ({READMISSION_FEATURES_ONE_ROW}) GROUP BY CUBE (hospital_state, hospital_type, admit_year)
"""

DRG_CHARGE_PERCENTILE = f"""
SELECT cost_id, drg_code, year, avg_covered_charges,
       percent_rank() OVER (PARTITION BY drg_code, year ORDER BY avg_covered_charges) AS percent_rank,
       count(*) OVER (PARTITION BY drg_code, year) AS peer_rows
FROM ({STG_COSTS})
"""

PAYER_MIX_BY_HOSPITAL = f"""
SELECT hospital_id, insurance_type, admissions,
       {pct('admissions', 'sum(admissions) OVER (PARTITION BY hospital_id)')} AS share_pct
FROM (SELECT hospital_id, insurance_type, count(*) AS admissions FROM ({PATIENT_ADMISSIONS})
      WHERE hospital_id IS NOT NULL GROUP BY 1, 2)
"""

OUT_OF_STATE_ADMISSIONS = f"""
SELECT hospital_state, admit_year, count(*) AS admissions, count(*) FILTER (WHERE patient_state <> hospital_state) AS out_of_state,
       {pct('count(*) FILTER (WHERE patient_state <> hospital_state)', 'count(*)')} AS out_of_state_pct
FROM ({PATIENT_ADMISSIONS}) WHERE patient_state IS NOT NULL AND hospital_state IS NOT NULL GROUP BY 1, 2
"""

HOSPITAL_YEAR_SCORECARD = f"""
WITH r AS (
  SELECT hospital_id, admit_year AS year, {_HOSPITAL_YEAR_RATES}
  FROM ({READMISSION_FEATURES_ONE_ROW}) WHERE hospital_id IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT hospital_id, year, count(*) AS cost_rows, count(*) FILTER (WHERE cost_efficiency_flag = 'High Cost Outlier') AS outlier_rows,
         {mean('charge_pct_vs_national', 2, 2, 'DECIMAL(20,2)')} AS avg_charge_pct_vs_national
  FROM ({MART_COST_MATCHED_DESCRIPTION}) GROUP BY 1, 2
)
SELECT coalesce(r.hospital_id, c.hospital_id) AS hospital_id, coalesce(r.year, c.year) AS year, r.admissions,
       r.readmission_rate_pct, c.cost_rows, c.outlier_rows, c.avg_charge_pct_vs_national
FROM r FULL OUTER JOIN c ON r.hospital_id = c.hospital_id AND r.year = c.year
"""

READMISSION_RATE_INTERVAL = f"""
SELECT hospital_id, admit_year, n, x, x / n AS rate,
       (x / n + 1.96 * 1.96 / (2 * n) - 1.96 * sqrt((x / n) * (1 - x / n) / n + 1.96 * 1.96 / (4 * n * n)))
           / (1 + 1.96 * 1.96 / n) AS lower,
       (x / n + 1.96 * 1.96 / (2 * n) + 1.96 * sqrt((x / n) * (1 - x / n) / n + 1.96 * 1.96 / (4 * n * n)))
           / (1 + 1.96 * 1.96 / n) AS upper
FROM (SELECT hospital_id, admit_year, count(*) AS n, count(*) FILTER (WHERE readmitted_30_days) AS x
      FROM ({READMISSION_FEATURES_ONE_ROW})
      WHERE hospital_id IS NOT NULL AND readmitted_30_days IS NOT NULL GROUP BY 1, 2)
"""

FEED_LINE_PROBLEMS = f"""
WITH raw AS (SELECT DISTINCT ON (file_name, line_no) * FROM admission_feed),
t AS (
  SELECT raw.*, CAST(nullif(trim(admit_date), '') AS DATE) AS t_admit,
         CAST(nullif(trim(discharge_date), '') AS DATE) AS t_dis,
         coalesce(CASE WHEN length(admission_id) > 20 THEN admission_id END,
                  CASE WHEN length(patient_id) > 20 THEN patient_id END,
                  CASE WHEN length(hospital_id) > 10 THEN hospital_id END,
                  CASE WHEN length(primary_diagnosis_code) > 10 THEN primary_diagnosis_code END,
                  CASE WHEN length(primary_diagnosis_desc) > 200 THEN primary_diagnosis_desc END,
                  CASE WHEN length(admission_type) > 30 THEN admission_type END,
                  CASE WHEN length(discharge_disposition) > 50 THEN discharge_disposition END) AS too_long,
         patient_id IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) AS known_patient,
         hospital_id IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL) AS known_hospital
  FROM raw
)
SELECT file_name, line_no, 'empty_id' AS rule, '' AS value FROM t WHERE admission_id = ''
UNION ALL SELECT file_name, line_no, 'missing_fields', NULL FROM t
  WHERE admission_id IS NULL OR patient_id IS NULL OR hospital_id IS NULL OR admit_date IS NULL
     OR discharge_date IS NULL OR admission_type IS NULL OR primary_diagnosis_code IS NULL
     OR primary_diagnosis_desc IS NULL OR los_days IS NULL OR readmitted_30_days IS NULL
     OR discharge_disposition IS NULL OR total_charges IS NULL OR icu_hours IS NULL
UNION ALL SELECT file_name, line_no, 'no_admit_date', admit_date FROM t WHERE t_admit IS NULL
UNION ALL SELECT file_name, line_no, 'discharge_before_admit', discharge_date FROM t WHERE t_dis < t_admit
UNION ALL SELECT file_name, line_no, 'bad_length', too_long FROM t WHERE too_long IS NOT NULL
UNION ALL SELECT file_name, line_no, 'unknown_patient', patient_id FROM t WHERE patient_id <> '' AND NOT known_patient
UNION ALL SELECT file_name, line_no, 'unknown_hospital', hospital_id FROM t WHERE hospital_id <> '' AND NOT known_hospital
"""

_VALUE_COLS = _FEED_VALUES.split(", ")

ADMISSION_VERSION_HISTORY = f"""
WITH rows AS (
  SELECT admission_id, {_FEED_VALUES}, 0 AS src, CAST(NULL AS TIMESTAMP) AS arrived_at,
         CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS INTEGER) AS line_no
  FROM admissions
  UNION ALL
  SELECT admission_id, {_FEED_VALUES}, 1, arrived_at, file_name, line_no FROM ({FEED_TYPED_LINES})
), marked AS (
  SELECT *, row_number() OVER w AS rn,
         {" AND ".join(f"(lag({c}) OVER w IS NOT DISTINCT FROM {c})" for c in _VALUE_COLS)} AS same_as_prev
  FROM rows WINDOW w AS (PARTITION BY admission_id ORDER BY src, arrived_at, file_name, line_no)
), kept AS (
  SELECT * FROM marked WHERE rn = 1 OR NOT same_as_prev
), numbered AS (
  SELECT *, row_number() OVER w2 AS krn, min(src) OVER (PARTITION BY admission_id) AS first_src,
         lead(arrived_at) OVER w2 AS next_from, lead(src) OVER w2 AS next_src
  FROM kept WINDOW w2 AS (PARTITION BY admission_id ORDER BY src, arrived_at, file_name, line_no)
)
SELECT admission_id, CAST(krn - CASE WHEN first_src = 0 THEN 1 ELSE 0 END AS INTEGER) AS version,
       arrived_at AS valid_from, next_from AS valid_to, next_src IS NULL AS is_current, {_FEED_VALUES}
FROM numbered
"""


APPROX_TOP_DIAGNOSES = f"""
SELECT icd_code, count(*) AS count_estimate FROM ({STG_DIAGNOSES})
GROUP BY icd_code ORDER BY count_estimate DESC, icd_code LIMIT 20
"""

TOP_DIAGNOSIS_PAIRS = f"""
WITH c AS (SELECT DISTINCT admission_id, icd_code FROM ({STG_DIAGNOSES}) WHERE admission_id IS NOT NULL)
SELECT a.icd_code AS code_a, b.icd_code AS code_b, count(*) AS admissions
FROM c a JOIN c b ON a.admission_id = b.admission_id AND a.icd_code < b.icd_code
GROUP BY 1, 2 ORDER BY admissions DESC, code_a, code_b LIMIT 100
"""

REPEATED_DIAGNOSIS_CODES = f"""
SELECT admission_id, icd_code, count(*) AS rows, list(diagnosis_id ORDER BY diagnosis_id) AS diagnosis_ids
FROM ({STG_DIAGNOSES}) WHERE admission_id IS NOT NULL
GROUP BY admission_id, icd_code HAVING count(*) > 1
"""

# Rank-sum form of the AUC: ties share the average rank, which counts them one half.
RISK_SCORE_AUC = f"""
WITH f AS (SELECT readmission_risk_score AS s, readmitted_30_days AS y FROM ({READMISSION_FEATURES_ONE_ROW})
           WHERE readmitted_30_days IS NOT NULL),
r AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS avg_rank FROM f)
SELECT count(*) FILTER (WHERE y) AS positives, count(*) FILTER (WHERE NOT y) AS negatives,
       (sum(avg_rank) FILTER (WHERE y) - count(*) FILTER (WHERE y) * (count(*) FILTER (WHERE y) + 1) / 2.0)
         / (count(*) FILTER (WHERE y) * count(*) FILTER (WHERE NOT y)) AS auc
FROM r
"""

RISK_SCORE_CALIBRATION = f"""
WITH f AS (SELECT admission_id, readmission_risk_score, readmitted_30_days FROM ({READMISSION_FEATURES_ONE_ROW})
           WHERE readmitted_30_days IS NOT NULL),
p AS (SELECT *, row_number() OVER (ORDER BY readmission_risk_score, admission_id) AS pos, count(*) OVER () AS n FROM f)
SELECT CAST(ceil(10.0 * pos / n) AS INTEGER) AS decile, count(*) AS admissions,
       min(readmission_risk_score) AS min_score, max(readmission_risk_score) AS max_score,
       {pct('count(*) FILTER (WHERE readmitted_30_days)', 'count(*)')} AS readmission_rate_pct
FROM p GROUP BY 1
"""


# Reachability over hospitals linked by a shared patient, to a fixed point.
HOSPITAL_SHARING_COMPONENTS = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT patient_id, hospital_id FROM ({STG_ADMISSIONS})
  WHERE patient_id IS NOT NULL AND hospital_id IS NOT NULL
), edges AS (
  SELECT DISTINCT a.hospital_id AS src, b.hospital_id AS dst FROM links a JOIN links b USING (patient_id)
), reach(hospital_id, other) AS (
  SELECT DISTINCT hospital_id, hospital_id FROM links
  UNION
  SELECT r.hospital_id, e.dst FROM reach r JOIN edges e ON r.other = e.src
), comp AS (
  SELECT hospital_id, min(other) AS component_id FROM reach GROUP BY hospital_id
)
SELECT hospital_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""

# Query name -> SQL of its expected result.
ORACLE_SQL = {
    "clean_hospitals": STG_HOSPITALS,
    "clean_patients": STG_PATIENTS,
    "clean_admissions": STG_ADMISSIONS,
    "clean_diagnoses": STG_DIAGNOSES,
    "clean_costs": STG_COSTS,
    "patient_admissions": PATIENT_ADMISSIONS,
    "comorbidity_counts": COMORBIDITY_COUNTS,
    "prior_admission_count": PRIOR_ADMISSION_COUNT,
    "readmission_features": READMISSION_FEATURES,
    "readmission_features_one_row": READMISSION_FEATURES_ONE_ROW,
    "mart_readmission_analysis": MART_READMISSION_ANALYSIS,
    "mart_cost_analysis": MART_COST_ANALYSIS,
    "mart_patient_summary": MART_PATIENT_SUMMARY,
    "monthly_readmissions": MONTHLY_READMISSIONS,
    "drg_benchmarks": DRG_BENCHMARKS,
    "hospital_quarter_tiers": HOSPITAL_QUARTER_TIERS,
    "stay_length_mismatches": STAY_LENGTH_MISMATCHES,
    "readmission_gap_days": READMISSION_GAP_DAYS,
    "readmission_episodes": READMISSION_EPISODES,
    "null_key_check": NULL_KEY_CHECK,
    "orphan_reference_check": ORPHAN_REFERENCE_CHECK,
    "disposition_outcomes": DISPOSITION_OUTCOMES,
    "rolling_90_day_readmissions": ROLLING_90_DAY_READMISSIONS,
    "feed_typed_lines": FEED_TYPED_LINES,
    "late_feed_lines": LATE_FEED_LINES,
    "ingest_change_summary": INGEST_CHANGE_SUMMARY,
    "recent_load_runs": RECENT_LOAD_RUNS,
    "readmission_by_insurance": READMISSION_BY_INSURANCE,
    "mart_readmission_year_baseline": MART_READMISSION_YEAR_BASELINE,
    "mart_cost_matched_description": MART_COST_MATCHED_DESCRIPTION,
    "diagnosis_summary": DIAGNOSIS_SUMMARY,
    "monthly_trend": MONTHLY_TREND,
    "readmission_rates": READMISSION_RATES,
    "readmission_summary": READMISSION_SUMMARY,
    "cost_records": COST_RECORDS,
    "drg_benchmark_summary": DRG_BENCHMARK_SUMMARY,
    "patient_risk_list": PATIENT_RISK_LIST,
    "demographics": DEMOGRAPHICS,
    "hospitals_above_rate": HOSPITALS_ABOVE_RATE,
    "teaching_comparison": TEACHING_COMPARISON,
    "top_drg_write_offs": TOP_DRG_WRITE_OFFS,
    "drg_cost_outliers": DRG_COST_OUTLIERS,
    "heart_failure_charges_by_size": HEART_FAILURE_CHARGES_BY_SIZE,
    "high_risk_by_disposition": HIGH_RISK_BY_DISPOSITION,
    "medicare_icu_share": MEDICARE_ICU_SHARE,
    "row_count_gate": ROW_COUNT_GATE,
    "duplicate_key_check": DUPLICATE_KEY_CHECK,
    "value_range_check": VALUE_RANGE_CHECK,
    "domain_length_check": DOMAIN_LENGTH_CHECK,
    "quality_report": QUALITY_REPORT,
    "risk_tier_outcomes": RISK_TIER_OUTCOMES,
    "late_loaded_admissions": LATE_LOADED_ADMISSIONS,
    "diagnosis_code_outcomes": DIAGNOSIS_CODE_OUTCOMES,
    "readmission_by_chapter": READMISSION_BY_CHAPTER,
    "readmission_by_stay_bucket": READMISSION_BY_STAY_BUCKET,
    "readmission_flag_agreement": READMISSION_FLAG_AGREEMENT,
    "hospital_rank_in_state": HOSPITAL_RANK_IN_STATE,
    "hospital_yoy_readmission_change": HOSPITAL_YOY_READMISSION_CHANGE,
    "admissions_cube": ADMISSIONS_CUBE,
    "drg_charge_percentile": DRG_CHARGE_PERCENTILE,
    "payer_mix_by_hospital": PAYER_MIX_BY_HOSPITAL,
    "out_of_state_admissions": OUT_OF_STATE_ADMISSIONS,
    "hospital_year_scorecard": HOSPITAL_YEAR_SCORECARD,
    "readmission_rate_interval": READMISSION_RATE_INTERVAL,
    "feed_line_problems": FEED_LINE_PROBLEMS,
    "admission_version_history": ADMISSION_VERSION_HISTORY,
    "approx_top_diagnoses": APPROX_TOP_DIAGNOSES,
    "top_diagnosis_pairs": TOP_DIAGNOSIS_PAIRS,
    "repeated_diagnosis_codes": REPEATED_DIAGNOSIS_CODES,
    "risk_score_auc": RISK_SCORE_AUC,
    "risk_score_calibration": RISK_SCORE_CALIBRATION,
    "hospital_sharing_components": HOSPITAL_SHARING_COMPONENTS,
}
