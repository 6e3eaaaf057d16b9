"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of tables:
``language_id``, ``line_dedup``, ``jaccard``, ``decontaminate`` and ``mixing`` (together
the corpus pipeline), and ``toxicity``, ``quality``, ``warc``, ``secret_scan``, ``topk``,
``fill_middle``, ``packing`` and ``whitening``.  Operators take DataFrames, read only the columns they are told to, and return
new DataFrames.  Intermediate tables go to the folder in ``spark.checkpoint.dir``.
"""
