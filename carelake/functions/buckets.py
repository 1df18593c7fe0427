"""Bucket labels.  A NULL input always falls into the last (else) label.

Each helper takes a column name (or SQL expression text) and returns one
parsed CASE expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> str:
    if not isinstance(c, str):
        raise TypeError("bucket helpers take a column name or SQL expression text")
    return c


def _ladder(value: str, steps: list[tuple[str, str]], otherwise: str) -> str:
    whens = " ".join(f"WHEN {value} {op} THEN '{label}'" for op, label in steps)
    return f"CASE {whens} ELSE '{otherwise}' END"


def hospital_size_sql(bed_count: str) -> str:
    return _ladder(_text(bed_count), [("< 100", "Small"), ("< 300", "Medium"), ("< 600", "Large")], "Extra-Large")


def age_group_sql(age: str) -> str:
    return _ladder(_text(age), [("< 18", "Pediatric"), ("< 45", "Adult"), ("< 65", "Middle-Aged"),
                                ("< 75", "Senior")], "Elderly")


def los_bucket_sql(los_days: str) -> str:
    return _ladder(_text(los_days), [("<= 1", "0-1 days"), ("<= 3", "2-3 days"), ("<= 7", "4-7 days"),
                                     ("<= 14", "8-14 days")], "15+ days")


def volume_tier_sql(total_discharges: str) -> str:
    return _ladder(_text(total_discharges), [("< 50", "Low Volume"), ("< 200", "Mid Volume")], "High Volume")


def hospital_size(bed_count: str) -> Column:
    return F.expr(hospital_size_sql(bed_count))


def age_group(age: str) -> Column:
    return F.expr(age_group_sql(age))


def los_bucket(los_days: str) -> Column:
    return F.expr(los_bucket_sql(los_days))


def volume_tier(total_discharges: str) -> Column:
    return F.expr(volume_tier_sql(total_discharges))


# ICD-10 chapter labels by the first letter of the code, in letter order.
ICD_CHAPTERS = {
    "A": "Infectious & Parasitic",
    "B": "Infectious & Parasitic",
    "C": "Neoplasms",
    "D": "Blood & Immune",
    "E": "Endocrine & Metabolic",
    "F": "Mental & Behavioral",
    "G": "Nervous System",
    "H": "Eye/Ear",
    "I": "Circulatory System",
    "J": "Respiratory System",
    "K": "Digestive System",
    "L": "Skin & Subcutaneous",
    "M": "Musculoskeletal",
    "N": "Genitourinary",
    "O": "Pregnancy & Childbirth",
    "P": "Perinatal",
    "Q": "Congenital Malformations",
    "R": "Symptoms & Signs",
    "S": "Injury & Trauma",
    "T": "Injury & Trauma",
    "Z": "Health Status Factors",
}


def icd_chapter_sql(clean_code: str) -> str:
    """Chapter of an already trimmed, upper-cased ICD code; 'Other' when unknown."""
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ICD_CHAPTERS.items())
    return f"CASE substring({_text(clean_code)}, 1, 1) {whens} ELSE 'Other' END"


def icd_chapter(clean_code: str) -> Column:
    return F.expr(icd_chapter_sql(clean_code))


def cost_efficiency_flag_sql(charges: str, benchmark: str) -> str:
    """Charges over 1.25x the benchmark are high outliers, under 0.75x low ones."""
    c, b = _text(charges), _text(benchmark)
    return (f"CASE WHEN {c} > {b} * 1.25BD THEN 'High Cost Outlier' "
            f"WHEN {c} < {b} * 0.75BD THEN 'Low Cost Outlier' ELSE 'Within Benchmark' END")


def cost_efficiency_flag(charges: str, benchmark: str) -> Column:
    return F.expr(cost_efficiency_flag_sql(charges, benchmark))
