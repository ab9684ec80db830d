"""vaultsmith: load raw CRM, sales, inventory and HR tables into a Data Vault on Spark.

Subpackages:

* ``functions``: column expressions (hash keys, trimming, row rules);
* ``sources``: declared raw tables, lookup lists and the versioned table store;
* ``operators``: generic hub, link, satellite, merge and check operators;
* ``plans``: the entity definitions and the whole restartable vault load;
* ``streaming``: continuous hub, link and satellite loads;
* ``jobs``: runnable jobs taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
