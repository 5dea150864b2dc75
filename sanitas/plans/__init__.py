"""The inspection domain: staging, cleaning, repair, normalization and reports."""
