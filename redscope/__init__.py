"""redscope: Spark-native authentication-log threat hunting and alert triage.

The package turns raw authentication logs, a list of known-bad (red-team)
event keys and a security-alert queue into labelled feature tables, samples,
chronological splits, fitted logistic models, exact ranking metrics and scored
outputs.  Every step is DataFrame / MLlib / Structured Streaming code, so the
same functions run on a laptop and on a cluster.

Layout:

* ``sources``   - table readers, raw-log schema, output guards and artifact sinks
* ``functions`` - column expressions: missing-value tests, features, scorecards, tiers, hashing
* ``operators`` - reusable DataFrame operators: quality gates, key matching,
                  sampling, splits, ranking metrics, calibration, history features
* ``models``    - the class-weighted logistic pipeline and a tree baseline
* ``plans``     - complete jobs and report tables built from the operators
* ``streaming`` - Structured Streaming versions of the scoring and labelling jobs
"""

__version__ = "0.1.0"
