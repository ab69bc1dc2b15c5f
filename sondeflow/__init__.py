"""sondeflow: dropsonde bulletin archives decoded, catalogued and analysed as Spark jobs.

Packages: ``functions`` (Column builders for the decoding rules),
``operators`` (DataFrame jobs), ``sources`` and ``sinks`` (tables, files,
HTTP), ``plans`` (ready queries over a tables folder) and ``streaming``
(the same results kept current from the fetch stream).
"""
