-- needs: prepared_shoppers
SELECT * FROM prepared_shoppers
