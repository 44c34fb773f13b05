from martline.cli import main

main()
