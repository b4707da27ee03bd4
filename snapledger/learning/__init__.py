"""Models that detect data quality issues missed by type validation.

All are fitted by aggregation, without iteration or sampling, so the same input always produces the
same model.
"""
