SELECT DISTINCT nameOrig AS src, nameDest AS dst FROM transfer_history WHERE nameOrig <> nameDest
