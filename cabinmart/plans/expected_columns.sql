SELECT source_name, unnest(names) AS column_name, unnest(types) AS expected_type
FROM (
    VALUES
        ('customer', ['Customer ID', 'Name', 'Customer Group ID', 'Email', 'Phone Number'],
            ['bigint', 'string', 'bigint', 'string', 'string']),
        ('customer_group', ['ID', 'Type', 'Name', 'Registry number'], ['bigint', 'string', 'string', 'string']),
        ('aeroplane', ['Airplane ID', 'Manufacturer', 'Airplane Model'], ['bigint', 'string', 'string']),
        ('trip', ['Trip ID', 'Origin City', 'Destination City', 'Airplane ID', 'Start Timestamp', 'End Timestamp'],
            ['bigint', 'string', 'string', 'bigint', 'timestamp', 'timestamp']),
        ('order', ['Order ID', 'Customer ID', 'Trip ID', 'Price (EUR)', 'Seat No', 'Status'],
            ['bigint', 'bigint', 'bigint', 'decimal(18,2)', 'string', 'string']),
        ('aeroplane_model',
            ['manufacturer', 'aircraft_model', 'max_seats', 'max_weight', 'max_distance', 'engine_type'],
            ['string', 'string', 'int', 'int', 'int', 'string'])
) AS sources (source_name, names, types)
