"""Sources: lake tables read with declared schemas, and the REST data source."""
