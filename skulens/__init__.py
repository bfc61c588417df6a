"""skulens: product-link analytics as lazy Spark DataFrame operators.

The library turns the data of a catalogue-to-images job (raw product-code
lists, stored search results, raw link files, stored web pages, measured image
sizes, image-row files and nested image documents) into clean, de-duplicated
and nested results, plus host-coverage and quality reports.

Layout:

* ``functions``  - column expressions (text cleaning, host rules, HTML reads).
* ``sources``    - readers of line files, tables and JSON documents; sinks.
* ``operators``  - DataFrame-in / DataFrame-out operators.
* ``plans``      - jobs that read named tables from a folder and compose operators.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
