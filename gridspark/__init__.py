"""Neighbourhood analytics on gridded data, and run-log jobs, as PySpark DataFrame code.

Operators live in ``gridspark.operators`` (plain ``DataFrame -> DataFrame`` functions),
table readers and sinks in ``gridspark.sources``, reusable column expressions in
``gridspark.functions``, end-to-end batch jobs in ``gridspark.plans`` and streaming jobs in
``gridspark.streaming``.
"""

__version__ = "0.1.0"
