from grouplect.cli import main

main()
