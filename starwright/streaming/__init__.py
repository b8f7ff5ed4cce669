"""Jobs that update tables incrementally with Structured Streaming.

Each call processes the files that have arrived since the previous run and then returns, so it can be scheduled.
No job uses a watermark: late data is never dropped, and duplicates are detected however late they arrive.
``source`` is the input folder, and defaults to the files of the corresponding warehouse table.
"""
