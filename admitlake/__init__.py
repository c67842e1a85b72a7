"""admitlake: Spark jobs over self-reported graduate-admissions results.

The package turns stored listing pages and landed JSON records into a typed
``applicants`` table, cleans and standardizes the text, loads new rows without
duplicates in batch or streaming mode, and answers cohort, score and
acceptance-rate questions.  Every job is a ``DataFrame -> DataFrame`` function
or a short job built from them; Python runs on executors only where no
built-in function can express the rule (HTML parsing, entity decoding,
string similarity, robots rules).
"""

__version__ = "0.1.0"
