"""Reading and writing: workbooks, CSV objects, source tables and the
versioned table store."""
