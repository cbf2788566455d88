SELECT store_id, state_registration,
       format('{}, {}, {}, {} {}', state_name, city_name, district, street,
              coalesce(complement, '')) AS address,
       tax_id
FROM stores
JOIN addresses USING (address_id)
JOIN cities USING (city_id, state_code)
JOIN states USING (state_code)
