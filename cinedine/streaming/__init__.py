"""The change-driven operators over Structured Streaming.

Tables are read as file streams.  Replayed rows are dropped by stateful
de-duplication on their sequence number (state in RocksDB, restored from the
query checkpoint), and each micro-batch is written by ``foreachBatch`` into a
folder named after its batch id, overwritten as a whole.  A replayed
micro-batch therefore rewrites the same folder and adds nothing, and a
restarted query resumes from its checkpoint.
"""
