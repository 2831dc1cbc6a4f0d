"""Data pipelines, with one package per domain.

In each package, `jobs` contains functions that write tables, `queries` contains read-only queries, and
`sql` contains reference SQL for their results. The other modules contain DataFrame transformations.
"""
