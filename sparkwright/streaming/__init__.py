"""Running versions of the statistics jobs over files arriving in a folder (Structured Streaming).

State lives in the streaming checkpoint, so a restarted query neither loses nor double-counts a row.
Each micro-batch writes its changed result rows into a folder named by the batch id, with overwrite,
so a batch replayed after a failure rewrites the folder the stream made for it instead of appending
twice; the stream writes nothing else under its output folder. The current
result is the latest row per key across those folders.
"""
