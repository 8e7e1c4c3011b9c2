"""basketlens: e-commerce shop analytics as Spark DataFrame operators.

The package turns four raw shop tables (customers, sessions, funnel events and
orders) into revenue KPIs, funnel and conversion figures, cohort retention,
delivery-speed effects, data-quality reports and headline findings.

Layout:
    functions/  column expressions shared by many operators (money, calendar, labels)
    sources/    reading, registering, storing and exporting tables
    operators/  DataFrame -> DataFrame analyses, derivations, checks and findings
    plans/      multi-step jobs that read folders and write results
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
