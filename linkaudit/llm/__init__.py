"""Operators that prepare text for training language models.

`quality`, `simhash`, `decontamination` and `licenses` evaluate documents. `extraction` and `warc`
process web pages, and `chat` processes conversations. `packing`, `sharding` and `token_files`
format the output for training. `queries` applies each operator to a directory of tables.

Unless documented otherwise, an operator reads only the columns listed in its docstring, so extra
columns cannot collide with its own. Id columns may have any type that Spark can sort.
"""
