-- Each leaf of loyalty_accounts.contact and booking_messages.passenger with its own first non-null value over all rows.
WITH l AS (SELECT row_number() OVER () - 1 AS pos, contact FROM loyalty_accounts),
b AS (SELECT row_number() OVER () - 1 AS pos, passenger FROM booking_messages)
SELECT 'loyalty_accounts' AS table_name, '.contact.phone.number' AS name, 'phone' AS parent, coalesce(arg_min(contact['phone']['number'], pos) FILTER (WHERE contact['phone']['number'] IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM l
UNION ALL
SELECT 'loyalty_accounts' AS table_name, '.contact.phone.kind' AS name, 'phone' AS parent, coalesce(arg_min(contact['phone']['kind'], pos) FILTER (WHERE contact['phone']['kind'] IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM l
UNION ALL
SELECT 'loyalty_accounts' AS table_name, '.contact.email' AS name, 'contact' AS parent, coalesce(arg_min(contact['email'], pos) FILTER (WHERE contact['email'] IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM l
UNION ALL
SELECT 'loyalty_accounts' AS table_name, '.contact.address.line1' AS name, 'address' AS parent, coalesce(arg_min(contact['address']['line1'], pos) FILTER (WHERE contact['address']['line1'] IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM l
UNION ALL
SELECT 'loyalty_accounts' AS table_name, '.contact.address.city' AS name, 'address' AS parent, coalesce(arg_min(contact['address']['city'], pos) FILTER (WHERE contact['address']['city'] IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM l
UNION ALL
SELECT 'loyalty_accounts' AS table_name, '.contact.address.postCode' AS name, 'address' AS parent, coalesce(arg_min(contact['address']['postCode'], pos) FILTER (WHERE contact['address']['postCode'] IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM l
UNION ALL
SELECT 'booking_messages', '.passenger.fullName', 'passenger', coalesce(arg_min(passenger['fullName'], pos) FILTER (WHERE passenger['fullName'] IS NOT NULL), ''), 'StringType' FROM b
UNION ALL
SELECT 'booking_messages', '.passenger.age', 'passenger', coalesce(arg_min(CAST(passenger['age'] AS VARCHAR), pos) FILTER (WHERE passenger['age'] IS NOT NULL), ''), 'IntegerType' FROM b
UNION ALL
SELECT 'booking_messages', '.passenger.docNum', 'passenger', coalesce(arg_min(passenger['docNum'], pos) FILTER (WHERE passenger['docNum'] IS NOT NULL), ''), 'StringType' FROM b
UNION ALL
SELECT 'booking_messages', '.passenger.nation', 'passenger', coalesce(arg_min(passenger['nation'], pos) FILTER (WHERE passenger['nation'] IS NOT NULL), ''), 'StringType' FROM b
