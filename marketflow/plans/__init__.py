"""End-to-end jobs over a folder of Parquet tables.

Every job takes ``(spark, tables)``, where ``tables`` is a folder holding one
``<name>.parquet`` per table, and returns a DataFrame with its result. Jobs
that publish to topics, write tables or run streams put their outputs and
checkpoints in a fresh folder under the session's shared checkpoint folder
(see :mod:`marketflow.session`) and return a read of what they wrote.

Stream jobs also take ``folder``, a shared folder for their outputs and
checkpoint: a later call with the same one goes on where the last one stopped
and adds only what is new. ``max_files`` bounds the files of one micro-batch, so
that a first run over a long history takes it in parts.
"""
