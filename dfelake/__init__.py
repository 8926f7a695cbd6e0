"""Spark jobs for Brazilian electronic fiscal documents.

Three flows, each a set of DataFrame operators composed into jobs:

* acquire: requested access keys -> fetch batches -> unpacked XML -> ledger;
* flatten: landed XML files -> date-partitioned item table + reject log;
* explain: error catalogue, curated answers and user feedback -> one served
  root cause and fix per validation error, with a language model filling gaps.
"""
