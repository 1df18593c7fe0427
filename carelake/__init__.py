"""carelake: hospital readmission and Medicare cost analytics on Spark.

The package turns raw hospital, patient, admission, diagnosis and Medicare
cost tables into cleaned staging frames, per-admission readmission risk
features and three marts (hospital readmission rates, cost benchmarks,
patient lifetime utilisation), and answers fixed and ad-hoc questions on
them.  Every operator is a function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans the whole job.
"""

__all__ = ["session", "schemas"]
