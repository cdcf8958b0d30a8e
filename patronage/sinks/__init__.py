"""Writers: catalog tables, dated snapshot slices, landing files and a relational export."""
