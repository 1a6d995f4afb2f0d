"""Gold star schema: three dimension tables, three fact tables and the views over them."""
