"""Composable ``DataFrame -> DataFrame`` operators.

Conventions shared by all operators:

* Null is the only missing value, and key columns are never null.
* A *numbered* series has ``step_no``, a contiguous zero-based row number per key, and
  ``n_steps``, the key's row count.
* Keys may be heavily skewed, so no operator sorts or collects all rows of a key in one task.
"""
