"""The sales warehouse: five tables that arrive as full CSV snapshots, and the marts built from them."""
