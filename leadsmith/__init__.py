"""Contact-data cleaning, record linkage and survivorship on Spark DataFrames.

Lead exports (contacts, property rows, skip-trace results) become one
template-shaped CRM import row per property address, with the best contacts
in numbered seller slots, plus data-quality reports and a run catalogue.
"""
